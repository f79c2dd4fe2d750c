-- uses: audit_landing
select *, row_number() over (
    partition by dataset, file_name order by fetched_at desc, response_id desc
) as age
from (
    select api_responses.*, byte_count, record_count
    from api_responses join audit_landing using (response_id)
    where status = 'usable'
    qualify row_number() over (
        partition by api_responses.dataset, api_responses.file_name, api_responses.run_id
        order by fetched_at desc, response_id desc
    ) = 1
)
