-- uses: requests
SELECT request_id, endpoint, status, n_records FROM requests
