select *
from (values
    ('generation', 'generation_twh', 'share_of_generation_pct'),
    ('demand', 'demand_twh', null),
    ('emissions', 'emissions_mtco2', 'share_of_emissions_pct'),
    ('carbon_intensity', 'emissions_intensity_gco2_per_kwh', null)
) as described (dataset, reading_column, share_column)
