SELECT id, split, species, ranged['culmen_length_mm'] AS num__culmen_length_mm,
       ranged['culmen_depth_mm'] AS num__culmen_depth_mm, ranged['flipper_length_mm'] AS num__flipper_length_mm,
       ranged['body_mass_g'] AS num__body_mass_g, indicators
FROM {{encoded_penguins}}
