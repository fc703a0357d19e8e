-- The size of each configured home's deployed forest.
SELECT home_id, count(*) AS n_trees, sum(len(nodes))::BIGINT AS n_nodes
FROM deployed_trees SEMI JOIN forest_settings USING (home_id)
GROUP BY home_id
