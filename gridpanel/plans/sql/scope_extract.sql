-- uses: raw_records
select *
from raw_records semi join expected_countries using (entity_code)
where date >= '2015-01' and (dataset in ('demand', 'carbon_intensity') or not is_aggregate_series)
