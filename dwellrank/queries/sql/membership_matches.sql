SELECT d.pcid, m.cust_no, m.ec_cust_grd_cd AS grade
FROM device_map d
JOIN member_grades m ON m.cust_no = d.userid
WHERE d.pcid IS NOT NULL AND m.ec_cust_grd_cd IS NOT NULL
