-- uses: model_table
select
    split, country_code,
    count(*) as observations, avg(abs(miss)) as mae, sqrt(avg(miss ** 2)) as rmse, avg(miss) as bias,
    if(count(distinct actual) > 1, 1 - avg(miss ** 2) / var_pop(actual), null) as r_squared
from (
    select *, carbon_intensity_gco2_per_kwh as actual, actual - carbon_intensity_lag_1 as miss
    from model_table
    where split <> 'Training'
)
group by split, rollup (country_code)
