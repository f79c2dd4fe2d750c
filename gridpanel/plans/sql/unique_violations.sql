-- uses: model_cells
select model, column_name, content as repeated_value, count(*) as row_count
from model_cells
where model like 'dim%'
    and column_name in ('country_code', 'country_name', 'month_key', 'month_start', 'year_month')
group by all
having count(content) > 1
