-- uses: model_cells
select
    model,
    case left(model, 3) when 'stg' then 'staging' when 'int' then 'intermediate' else 'marts' end
        as layer,
    if(left(model, 3) in ('stg', 'int'), 'view', 'table') as materialization,
    count(*) // count(distinct column_name) as row_count,
    count(distinct column_name)::int as column_count,
    count(*) - count(content) as null_cells
from model_cells
group by model
