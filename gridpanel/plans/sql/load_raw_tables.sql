-- uses: read_envelopes
select dataset, count(*) as row_count, count(distinct entity_code) as countries,
    min(date) as first_month, max(date) as last_month
from read_envelopes
group by dataset
qualify count(*) over () = 4
