WITH players AS (
    SELECT feature AS tested, category, avg(abs(value)) AS importance,
           coalesce('cat__' || feature || '__' || category, 'num__' || feature) AS name
    FROM {{player_values}}
    GROUP BY feature, category
)
SELECT name AS feature, row_number() OVER (ORDER BY importance DESC, name)::INTEGER AS rank,
       CASE WHEN contains(name, 'bed') THEN 'Habitaciones'
            WHEN contains(name, 'bath') THEN 'Baños'
            WHEN contains(name, 'acre_lot') THEN 'Terreno (acres)'
            WHEN contains(name, 'house_size') THEN 'Tamaño casa (sqft)'
            WHEN contains(name, 'status__for_sale') THEN 'Estado: En venta'
            WHEN contains(name, 'status__ready_to_build') THEN 'Estado: Listo construir'
            WHEN contains(name, 'brokered_by') THEN 'Agencia inmobiliaria'
            ELSE array_to_string([upper(word[1]) || word[2:] FOR word IN split(tested, '_')], '_') || ': ' || category
       END AS display_name, importance
FROM players
QUALIFY rank <= 15
