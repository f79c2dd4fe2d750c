-- uses: country_set_diff, dataset_columns
select dataset, unnest(finding::struct(check_name varchar, column_name varchar, finding double))
from (
    select dataset, unnest([
        ('rows', null::varchar, count(*)::double),
        ('countries', null, count(distinct entity_code)),
        ('nulls', 'entity', count(*) - count(entity)),
        ('nulls', 'entity_code', count(*) - count(entity_code)),
        ('nulls', 'date', count(*) - count(date)),
        ('nulls', reading_column, count(*) - count(reading)),
        ('minimum', reading_column, min(reading)),
        ('maximum', reading_column, max(reading)),
        ('nulls', 'series', count(*) - count(series)),
        ('nulls', share_column, count(*) - count(share_pct)),
        ('minimum', share_column, min(share_pct)),
        ('maximum', share_column, max(share_pct))
    ][1:if(share_column is null, 8, 12)]) as finding
    from raw_records join dataset_columns using (dataset)
    group by dataset, reading_column, share_column
)
union all
select dataset, 'duplicate_key_groups', null, count_if(copies > 1)
from (select dataset, count(*) as copies from raw_records group by dataset, entity_code, date, series)
group by dataset
union all
select dataset, 'missing_countries', null, count_if(status = 'missing')
from country_set_diff group by dataset
union all
select dataset, 'unexpected_countries', null, count_if(status = 'unexpected')
from country_set_diff group by dataset
