-- Shapley's definition, leaf by leaf: a player's gain over every coalition of the others on the path, weighted.
WITH leaves AS MATERIALIZED {{listing_leaves}}, games AS (
    SELECT *, unnest(range(1 << len(players))) AS coalition
    FROM (SELECT * EXCLUDE (ids), unnest(players) AS player FROM leaves)
), parts AS (
    SELECT tree, node, follows, player.feature, player.category, sum(
               gamma(bit_count(coalition) + 1) * gamma(len(players) - bit_count(coalition)) / gamma(len(players) + 1)
               * leaf_value * ((follows >> player.place & 1) - player.share) * list_product([
                   CASE WHEN other.place = player.place THEN 1
                        WHEN (coalition >> other.place & 1) = 1 THEN follows >> other.place & 1
                        ELSE other.share END FOR other IN players])) AS part
    FROM games
    WHERE (coalition >> player.place & 1) = 0
    GROUP BY ALL
)
SELECT id, feature, category, sum(part) AS value
FROM (SELECT tree, node, follows, unnest(ids) AS id FROM leaves) JOIN parts USING (tree, node, follows)
GROUP BY ALL
