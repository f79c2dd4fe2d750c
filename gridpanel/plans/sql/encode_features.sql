-- uses: model_table
select
    country_code, month, split,
    (columns('^(.*_(lag_\d+|rolling_3|sin|cos))$')
        - avg(if(trains, columns('^(.*_(lag_\d+|rolling_3|sin|cos))$'), null)) over ())
    / if(stddev_pop(if(trains, columns('^(.*_(lag_\d+|rolling_3|sin|cos))$'), null)) over () < 1e-9,
        1, stddev_pop(if(trains, columns('^(.*_(lag_\d+|rolling_3|sin|cos))$'), null)) over ()) as "\1",
    country_index,
    max(country_index) over () + 1 as indicator_count
from (select *, split = 'Training' as trains from model_table)
left join (
    select distinct country_code, dense_rank() over (order by country_code) - 1 as country_index
    from model_table
    where split = 'Training'
) using (country_code)
qualify indicator_count > 0
