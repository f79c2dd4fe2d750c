-- uses: model_cells
select model, country_code, month, energy_source, count(*) as row_count
from model_cells
where column_name = 'month'
group by all
having count(*) > 1
