-- uses: records_for_live_model as to_score, scored
SELECT request_id, record_no, model_id, prediction FROM scored
