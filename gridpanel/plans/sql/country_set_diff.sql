-- uses: raw_records
select
    dataset, entity_code,
    if(seen is null, 'missing', if(wanted, 'present', 'unexpected')) as status,
    coalesce(seen, 0) as row_count
from (
    select dataset, entity_code, count(*) as seen from raw_records
    where entity_code is not null group by all
)
full join (
    select unnest(['generation', 'demand', 'emissions', 'carbon_intensity']) as dataset,
        entity_code, true as wanted
    from expected_countries
) using (dataset, entity_code)
