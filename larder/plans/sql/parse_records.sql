-- uses: records
SELECT request_id, record_no, received_at, {nutrients}, fat_carb_ratio FROM records
