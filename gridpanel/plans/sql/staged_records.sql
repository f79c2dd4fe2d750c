-- uses: raw_records
select
    dataset,
    regexp_replace(entity, '^\p{Zs}+|\p{Zs}+$', '', 'g') as country_name,
    upper(regexp_replace(entity_code, '^\p{Zs}+|\p{Zs}+$', '', 'g')) as country_code,
    try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d$') as date) as month,
    regexp_replace(series, '^\p{Zs}+|\p{Zs}+$', '', 'g') as energy_source,
    reading,
    share_pct
from raw_records
where not is_aggregate_entity
    and (dataset in ('demand', 'carbon_intensity') or not is_aggregate_series)
