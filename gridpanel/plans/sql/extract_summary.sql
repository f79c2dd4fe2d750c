-- uses: land_extracts
select dataset, file_name, entity_code, coalesce(found, 0) as record_count,
    land_extracts.record_count as file_records, first_date, last_date
from land_extracts
join (
    select response_id, unnest(list_distinct(requested_codes)) as entity_code from api_responses
) using (response_id)
left join (
    select response_id, entity_code, count(*) as found from response_records group by all
) using (response_id, entity_code)
