-- uses: response_records
select dataset, file_name, response_id, run_id, byte_count, sha256(payload) as sha256,
    record_count, first_date, last_date
from run_responses
join (
    select response_id, min(date) as first_date, max(date) as last_date
    from response_records group by all
) using (response_id)
where age = 1
