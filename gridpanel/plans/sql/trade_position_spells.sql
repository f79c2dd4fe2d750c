-- uses: rolling_trends
select
    country_code, min(month) as start_month, max(month) as end_month, trade_position,
    lag(trade_position) over (partition by country_code order by min(month)) as previous_position,
    count(*) as observations, avg(trend) as average_dependence_pct
from (
    select
        country_code, month, import_dependence_12m_avg as trend,
        if(abs(trend) <= 1e-9, 'balanced', if(trend > 0, 'importer', 'exporter')) as trade_position,
        row_number() over (partition by country_code order by month)
            - row_number() over (partition by country_code, trade_position order by month) as island
    from rolling_trends
    where trend is not null
)
group by country_code, trade_position, island
