-- uses: dataset_columns
select
    response_id, run_id, dataset, file_name,
    case
        when reading_column is null then 'unknown_dataset'
        when http_status is distinct from 200 then 'http_error'
        when payload is null then 'missing'
        when payload = '' then 'empty'
        when json_type(body) is distinct from 'OBJECT' then 'malformed'
        when coalesce(json_type(body, '$.data'), 'NULL') = 'NULL' then 'no_records'
        when json_type(body, '$.data') <> 'ARRAY' then 'malformed'
        when json_array_length(body, '$.data') = 0 then 'no_records'
        when list_distinct(json_type(body, '$.data[*]')) <> ['OBJECT'] then 'malformed'
        else 'usable'
    end as status,
    strlen(payload) as byte_count,
    if(status = 'usable', json_array_length(body, '$.data'), 0)::bigint as record_count
from (select *, if(json_valid(payload), payload, null) as body from api_responses)
left join dataset_columns using (dataset)
