SELECT dimension, member_id, name, is_default, weight / sum(weight) OVER (PARTITION BY dimension) AS share
FROM ({{weights}})
