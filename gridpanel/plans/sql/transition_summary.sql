-- uses: rolling_trends
select
    country_code, min(month) as start_month, max(month) as end_month,
    first(renewable_share_12m_avg order by month) as renewable_share_start,
    last(renewable_share_12m_avg order by month) as renewable_share_end,
    first(carbon_intensity_12m_avg order by month) as carbon_intensity_start,
    last(carbon_intensity_12m_avg order by month) as carbon_intensity_end,
    renewable_share_end - renewable_share_start as renewable_change_pp,
    100 - 100 * carbon_intensity_end / nullif(carbon_intensity_start, 0)
        as carbon_intensity_reduction_pct
from rolling_trends
where renewable_share_12m_avg + carbon_intensity_12m_avg is not null
group by country_code
