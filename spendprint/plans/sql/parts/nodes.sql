-- One row per node of every saved tree.
SELECT model_id, round_no, unnest(nodes, recursive := true) FROM model_trees
