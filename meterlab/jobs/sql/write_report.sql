-- The exported report reads back unchanged.
-- uses: impurity_importance
SELECT * FROM impurity_importance
