WITH birds AS MATERIALIZED {{penguin_impute_minmax}}, neighbours AS (
    SELECT asked.id, asked.species AS actual, known.species AS prediction
    FROM birds AS asked, birds AS known
    WHERE asked.split = 'test' AND known.split = 'train'
    QUALIFY row_number() OVER (PARTITION BY asked.id ORDER BY round(
        (asked.num__culmen_length_mm - known.num__culmen_length_mm) ** 2
        + (asked.num__culmen_depth_mm - known.num__culmen_depth_mm) ** 2
        + (asked.num__flipper_length_mm - known.num__flipper_length_mm) ** 2
        + (asked.num__body_mass_g - known.num__body_mass_g) ** 2
        + len(asked.indicators) + len(known.indicators) - 2 * len(list_intersect(asked.indicators, known.indicators)),
        9), known.id) <= 5
)
SELECT id, actual, prediction, count(*) / sum(count(*)) OVER (PARTITION BY id) AS probability
FROM neighbours
GROUP BY id, actual, prediction
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, prediction) = 1
