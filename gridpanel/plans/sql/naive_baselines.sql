-- uses: model_table
select
    model, split,
    count(*) as observations, avg(abs(miss)) as mae, sqrt(avg(miss ** 2)) as rmse, avg(miss) as bias,
    if(count(distinct actual) > 1, 1 - avg(miss ** 2) / var_pop(actual), null) as r_squared,
    (row_number() over (partition by split order by round(mae, 6), place))::int as model_rank
from (
    select
        split, carbon_intensity_gco2_per_kwh as actual, unnest([1, 2, 3]) as place,
        unnest([
            'Persistence: previous month', 'Seasonal naive: previous year',
            'Three-month historical average'
        ]) as model,
        actual - unnest([carbon_intensity_lag_1, carbon_intensity_lag_12, carbon_intensity_rolling_3])
            as miss
    from model_table
    where split <> 'Final test'
)
group by model, split, place
