-- uses: run_responses
select
    age, dataset, file_name, response_id,
    record ->> 'entity' as entity,
    record ->> 'entity_code' as entity_code,
    (record ->> 'is_aggregate_entity')::boolean as is_aggregate_entity,
    record ->> 'date' as date,
    if(share_column is null, null, record ->> 'series') as series,
    if(share_column is null, null, record ->> 'is_aggregate_series')::boolean as is_aggregate_series,
    (record ->> reading_column)::double as reading,
    (record ->> share_column)::double as share_pct
from (select * exclude (payload), unnest(payload -> '$.data[*]') as record from run_responses)
join dataset_columns using (dataset)
