SELECT id, split, species, standard['culmen_length_mm'] AS num__culmen_length_mm,
       standard['culmen_depth_mm'] AS num__culmen_depth_mm, standard['flipper_length_mm'] AS num__flipper_length_mm,
       standard['body_mass_g'] AS num__body_mass_g, indicators
FROM {{encoded_penguins}}
