SELECT * FROM ({{table_sizes}}) WHERE table_name IN ('games', 'platforms', 'countries')
