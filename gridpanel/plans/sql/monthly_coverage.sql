-- uses: raw_records
select dataset, entity_code, min(date) as first_date, max(date) as last_date,
    count(distinct date) as distinct_dates
from raw_records
group by all
