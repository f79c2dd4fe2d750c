-- uses: model_table
select
    validation_year::int as validation_year,
    count(*) filter (year(month) < validation_year) as training_rows,
    max(month) filter (year(month) < validation_year) as training_end,
    count(*) filter (year(month) = validation_year) as validation_rows,
    min(month) filter (year(month) = validation_year) as validation_start,
    max(month) filter (year(month) = validation_year) as validation_end
from range(2019, 2023) as folds (validation_year)
left join model_table on year(month) <= validation_year
group by all
