-- uses: fct_country_source_monthly
with sources as (
    select
        country_code, month, energy_source,
        sum(generation_twh) over w as g,
        sum(emissions_mtco2) over w as e,
        generation_twh / sum(generation_twh) over w as share,
        emissions_mtco2 / generation_twh as factor
    from fct_country_source_monthly
    where month >= date '2016-01-01' and generation_twh > 1e-9 and emissions_mtco2 is not null
    window w as (partition by country_code, month)
),
months as (select country_code, month, max(g) as g, max(e) as e from sources group by all),
pairs as (
    select b.country_code, a.month as earlier, b.month as later, a.g as g0, b.g as g1, a.e as e0, b.e as e1
    from months a join months b
        on a.country_code = b.country_code and year(b.month) = year(a.month) + 1
        and strftime(a.month, '%m-%d') = strftime(b.month, '%m-%d')
),
named as (
    select distinct p.*, s.energy_source
    from pairs p join sources s on s.country_code = p.country_code and s.month in (earlier, later)
),
effects as (
    select
        n.country_code, later,
        e1 - e0 as change,
        (g1 - g0) * (e0 / g0 + e1 / g1) / 2 as volume,
        (g0 + g1) / 2 * sum(
            (coalesce(b.share, 0) - coalesce(a.share, 0))
            * (coalesce(a.factor, b.factor) + coalesce(b.factor, a.factor)) / 2
        ) as mix,
        (g0 + g1) / 2 * sum(coalesce((a.share + b.share) / 2 * (b.factor - a.factor), 0)) as factors
    from named n
    left join sources a
        on a.country_code = n.country_code and a.energy_source = n.energy_source and a.month = earlier
    left join sources b
        on b.country_code = n.country_code and b.energy_source = n.energy_source and b.month = later
    group by n.country_code, later, g0, g1, e0, e1
)
select
    country_code,
    year(later)::int as calendar_year,
    count(*) as months_compared,
    sum(change) as emissions_change_mtco2,
    sum(volume) as volume_effect_mtco2,
    sum(mix) as mix_effect_mtco2,
    sum(factors) as factor_effect_mtco2
from effects
group by all
