-- One row per node of the deployed trees, with its feature by name.
SELECT home_id, tree, place, features[node.feature + 1] AS feature, node.threshold, node.left AS left_place,
  node.right AS right_place, node.value AS node_value, node.gain
FROM (SELECT *, unnest(nodes) AS node, unnest(range(len(nodes)))::INT AS place FROM deployed_trees)
