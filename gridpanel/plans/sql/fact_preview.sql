-- uses: fct_country_monthly_energy
select * from fct_country_monthly_energy
order by country_name, month, columns(*)
limit 5
