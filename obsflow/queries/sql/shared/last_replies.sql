last_replies AS (
    SELECT response_id, location_id, start_date, end_date, status, {{json_object}} AS doc
    FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY location_id, start_date, end_date ORDER BY response_id DESC) = 1
)
