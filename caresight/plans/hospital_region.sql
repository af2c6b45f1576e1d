SELECT region
FROM hospitals
WHERE translate(hospital, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE 'centro hospitalar%'
ORDER BY hospital
LIMIT 1
