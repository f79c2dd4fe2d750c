-- uses: analysis_panel
select
    left(month::varchar, 7) as year_month, source_group, count(distinct country_code) as countries,
    sum(generation) as generation_twh,
    100 * sum(generation) / nullif(sum(domestic_generation_twh), 0) as share_pct,
    avg(own_share) as average_share_pct
from (
    select
        *,
        unnest(['Renewable', 'Fossil', 'Nuclear']) as source_group,
        unnest([renewable_generation_twh, fossil_generation_twh, nuclear_generation_twh]) as generation,
        unnest([renewable_share_pct, fossil_share_pct, nuclear_share_pct]) as own_share
    from analysis_panel
)
group by all
