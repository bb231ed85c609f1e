"""Validate and parse JSON requests to the grading service, and build request bodies and responses.

All parsing runs in the JVM. An invalid body is reported through its status instead of raising an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from larder.functions.nutrition import RATIO_INPUTS, fat_carb_ratio
from larder.functions.values import column, finite_or_null, quoted
from larder.models.scoring import Predictor
from larder.operators.redelivery import deduplicate_by_request_id
from larder.operators.sampling import DEFAULT_SEED, shuffle_rows
from larder.schema import NUTRIENTS, RATIO

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/batch_predict"
RECORDS_PER_BODY = 100

_PARSER_OPTIONS_SQL = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread',
    'maxNumLen', '{2**31 - 1}', 'maxStringLen', '{2**31 - 1}')"""
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Use 52 bits of the body's hash so that the sentinel is exactly representable as a double.
_SENTINEL_SQL = "shiftright(xxhash64(body), 12)"


def check_requests(
    requests: DataFrame, nutrients: Sequence[str] = NUTRIENTS
) -> DataFrame:
    """Validate each row's `body` against its `endpoint`, and append `status`, `n_records` and `records`.

    The status is the first that applies:
      malformed       not exactly one standard JSON value, or the wrong shape for the endpoint: the single
                      endpoint expects an object, any other an array of objects
      absent_feature  a nutrient key is missing from every record
      bad_value       a nutrient or ratio is neither null nor a finite number
      ok              the request can be scored

    `records` is set only if the status is ok. Each record has the nutrients and the ratio, which is derived if missing.
    """
    keys = [quoted(key) for key in (*nutrients, RATIO)]
    record_type = f"struct<{', '.join(f'{key} double' for key in keys)}>"
    passthrough_cols = [quoted(name) for name in requests.columns]
    parsed = _evaluate_once(
        requests,
        passthrough_cols,
        _parsed=_parse_sql(_wrap_with_sentinel_sql(), record_type),
    )
    records_sql = "get(_parsed.lists, 0)"
    is_well_formed = f"""array_size(_parsed.lists) = 2
        AND get(get(_parsed.lists, 1), 0).{RATIO} = {_SENTINEL_SQL}
        AND (endpoint <> '{SINGLE_ENDPOINT}' OR array_size({records_sql}) = 1)
        AND forall({records_sql}, record -> record IS NOT NULL)"""
    is_infinite = (
        f"greatest({', '.join(f'abs(record.{key})' for key in keys)}) = double('inf')"
    )
    has_all_nutrients = " AND ".join(
        f"exists({records_sql}, record -> record.{key} IS NOT NULL)"
        for key in keys[:-1]
    )
    status = f"""CASE WHEN ({is_well_formed}) IS NOT TRUE THEN 'malformed'
        WHEN _parsed.unread IS NOT NULL OR NOT ({has_all_nutrients}) THEN {_fallback_status_sql(nutrients)}
        WHEN exists({records_sql}, record -> {is_infinite}) THEN 'bad_value'
        ELSE 'ok' END"""

    def with_ratio(record: Column) -> Column:
        if not set(RATIO_INPUTS) <= set(nutrients):
            return record
        derived_ratio = fat_carb_ratio(*(record[key] for key in RATIO_INPUTS))
        return record.withField(RATIO, coalesce(record[RATIO], derived_ratio))

    return _evaluate_once(parsed, [*passthrough_cols, "_parsed"], status=status).select(
        *passthrough_cols,
        "status",
        expr(f"if(status = 'malformed', NULL, array_size({records_sql})) AS n_records"),
        when(expr("status = 'ok'"), transform(expr(records_sql), with_ratio)).alias(
            "records"
        ),
    )


def required_keys(feature_names: Sequence[str]) -> list[str]:
    """Return the request keys required by a model with these features. The ratio is derived from its inputs."""
    required = [*feature_names, *(RATIO_INPUTS if RATIO in feature_names else ())]
    return [name for name in dict.fromkeys(required) if name != RATIO]


def explode_records(
    validated: DataFrame, keep: Sequence[str], keep_refused: bool = False
) -> DataFrame:
    """Explode requests into one row per record: (`keep`..., record_no, features...).

    With `keep_refused`, each rejected request yields one row whose record_no and features are null.
    """
    # An inner explode would make the optimizer build the records twice, the first time only to test for emptiness.
    records = validated.select(
        *keep, posexplode_outer("records").alias("record_no", "_record")
    )
    return (
        records if keep_refused else records.filter("record_no IS NOT NULL")
    ).select(*keep, "record_no", "_record.*")


def deduplicate_requests(
    requests: DataFrame,
    keep: Sequence[str] = (),
    disorder: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Return one row per request with its id, endpoint, body and `keep` columns.

    See `deduplicate_by_request_id` for the options.
    """
    return deduplicate_by_request_id(
        requests, ["endpoint", "body", *keep], disorder, in_place
    )


def parse_records(
    requests: DataFrame,
    keep: Sequence[str] = ("request_id", "received_at"),
    disorder: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Deduplicate a table or stream of requests and parse the valid ones into typed records."""
    return explode_records(
        check_requests(deduplicate_requests(requests, keep, disorder, in_place)), keep
    )


def single_reply(prediction: Column) -> Column:
    """`{"prediction":N}`, or null without a prediction."""
    return concat(lit('{"prediction":'), prediction.cast("string"), lit("}"))


def format_batch_response(predictions: Column) -> Column:
    """Format an array of predictions as a JSON array of single-prediction responses."""
    return concat(
        lit("["), array_join(transform(predictions, single_reply), ","), lit("]")
    )


def score_requests(requests: DataFrame, predictor: Predictor) -> DataFrame:
    """Validate each request against the model's feature names and score it, without a shuffle.

    Appends `status`, `n_records`, `predictions` and the JSON `response`; the last two are null for a rejected request.
    `body` is kept only for rejected requests. No data cleaning is applied before scoring.
    """
    validated = check_requests(requests, required_keys(predictor.model.feature_names))
    is_single = col("endpoint") == SINGLE_ENDPOINT
    response = when(is_single, single_reply(get("predictions", 0))).otherwise(
        format_batch_response(col("predictions"))
    )
    scored = validated.withColumn(
        "predictions", predictor.predictions_within(col("records"))
    )
    return scored.withColumns({"response": response, "body": rejected_body()}).drop(
        "records"
    )


def rejected_body() -> Column:
    return when(col("status") != "ok", col("body"))


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their status and body, for debugging clients."""
    return validated.filter(col("status") != "ok").select(
        "request_id", "endpoint", "status", "body"
    )


def batch_records(
    df: DataFrame, size: int = RECORDS_PER_BODY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Batch a numeric table into JSON arrays of `size` records: (batch_no, n_records, body).

    Only the last batch may be smaller. Rows are assigned in a seeded random order, and non-finite values become null.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, not {size}")
    record = struct(*(finite_or_null(column(name)).alias(name) for name in df.columns))
    shuffled = shuffle_rows(df, seed, "_position").select(
        "_position", record.alias("record")
    )
    records = sort_array(collect_list(struct("_position", "record")))["record"]
    return shuffled.groupBy(expr(f"(_position - 1) div {size}").alias("batch_no")).agg(
        count("*").cast("int").alias("n_records"),
        to_json(records, {"ignoreNullFields": "false"}).alias("body"),
    )


def _wrap_with_sentinel_sql(body: str = "body") -> str:
    """Build SQL for a JSON document whose `lists` holds the body's records, then a sentinel the body cannot forge.

    Spark's parser ignores text after the first value. The sentinel detects this, as it is the second list only if the
    body is exactly one value.
    """
    records_sql = (
        f"if(endpoint = '{SINGLE_ENDPOINT}', concat('[', {body}, ']'), {body})"
    )
    return f"""concat('{{"lists":[', {records_sql}, ',[{{"{RATIO}":', string({_SENTINEL_SQL}), '}}]]}}')"""


def _parse_sql(document: str, record_type: str) -> str:
    """Build SQL that parses a sentinel-wrapped document into `lists` and `unread`, which is set on a type mismatch."""
    schema = _sql_string_literal(f"lists array<array<{record_type}>>, unread string")
    return f"from_json({document}, {schema}, {_PARSER_OPTIONS_SQL})"


def _fallback_status_sql(nutrients: Sequence[str]) -> str:
    """Build SQL for the status of a well-formed body when parsing it as doubles is inconclusive.

    Null, missing and mistyped values all parse to a null double, so the values are reparsed as strings. Each JSON
    string, keys included, is first prefixed with a marker, so that only JSON numbers can be cast to double.
    """
    prefixed_document = _wrap_with_sentinel_sql(
        f"""regexp_replace(body, {_sql_string_literal(_JSON_STRING_PATTERN)}, '"~$1"')"""
    )
    keys = [_sql_string_literal(f"~{name}") for name in (*nutrients, RATIO)]
    has_all_nutrients = f"forall(array({', '.join(keys[:-1])}), name -> exists(objects, one -> map_contains_key(one, name)))"
    last_value = "try_element_at(filter(map_entries(one), member -> member.key = name), -1).value"
    is_bad_value = f"(abs(try_cast(coalesce({last_value}, '0') AS double)) < double('inf')) IS NOT TRUE"
    # The parser recovers from syntax errors inside a value that it converts, but not inside one that it skips.
    is_malformed = f"from_json({_wrap_with_sentinel_sql()}, 'unused int, unread string', {_PARSER_OPTIONS_SQL}).unread IS NOT NULL"
    status = f"""CASE WHEN NOT {has_all_nutrients} THEN 'absent_feature'
        WHEN exists(objects, one -> exists(array({", ".join(keys)}), name -> {is_bad_value})) THEN 'bad_value'
        ELSE 'ok' END"""
    string_records = (
        f"get({_parse_sql(prefixed_document, 'map<string, string>')}.lists, 0)"
    )
    return f"if({is_malformed}, 'malformed', transform(array({string_records}), objects -> {status})[0])"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _evaluate_once(
    df: DataFrame, passthrough_cols: Sequence[str], **expressions: str
) -> DataFrame:
    """Compute columns in a generator, which keeps the optimizer from inlining them into every downstream filter."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return df.selectExpr(*passthrough_cols, f"inline_outer(array(struct({fields})))")
