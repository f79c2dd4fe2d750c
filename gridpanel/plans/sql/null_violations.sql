-- uses: model_cells
select model, column_name, country_code, month, energy_source
from model_cells
where content is null
    and not (model like 'stg%' and column_name = 'country_name')
    and not (model like 'fct%' and column_name like '%emissions_mtco2')
