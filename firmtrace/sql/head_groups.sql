SELECT h.ord, h.name, g.group_name
FROM head_list AS h
LEFT JOIN firm_groups AS g ON h.name = g.firm
