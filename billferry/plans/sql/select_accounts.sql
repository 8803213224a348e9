-- The subscribers of the four planned waves.
SELECT 'wave_a' AS wave, uid, login, group_code FROM subscribers WHERE uid BETWEEN 20 AND 5000
UNION ALL SELECT 'wave_b', uid, login, group_code FROM subscribers WHERE login IN ('test', 'admin', 'head_office')
UNION ALL SELECT 'wave_c', uid, login, group_code FROM subscribers WHERE group_code NOT IN (1, 2)
UNION ALL SELECT 'wave_d', uid, login, group_code FROM subscribers WHERE group_code IN (2, 7)
