SELECT * FROM silver WHERE country = 'united_marches' AND state = 'new_halvern'
