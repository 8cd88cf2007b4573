-- requests
SELECT request_id, errors, len(errors) = 0 AS valid FROM checked
