-- uses: share_pairs
select
    country_code, share, count(x) as pairs,
    if(count(distinct x) > 1, covar_pop(x, y) / var_pop(x), null) as slope,
    avg(y) - slope * avg(x) as intercept,
    min(x) as share_min, max(x) as share_max
from share_pairs
group by country_code, share
