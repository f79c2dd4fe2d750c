-- uses: share_pairs
-- The rank from below minus the rank from above is a linear function of the average rank.
select
    country_code, share, count(x) as pairs,
    if(least(count(distinct x), count(distinct y)) > 1, corr(x, y), null) as pearson_correlation,
    if(pearson_correlation is null, null, corr(x_rank, y_rank) filter (x is not null))
        as spearman_correlation
from (
    select
        *,
        rank() over (series order by x) - rank() over (series order by -x) as x_rank,
        rank() over (series order by y) - rank() over (series order by -y) as y_rank
    from share_pairs
    window series as (partition by country_code, share)
)
group by country_code, share
