-- Prepared train vectors labelled 1.0 or 0.0 by the 0.5 threshold.
WITH v AS (SELECT day_id, split, features, targets FROM load_days WHERE features IS NOT NULL AND len(features) = 11 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0),
cells AS (SELECT split AS split, unnest(features) AS x, generate_subscripts(features, 1) AS pos FROM v),
mx AS (SELECT split, list(m ORDER BY pos) AS m FROM (SELECT split, pos, max(abs(x)) AS m FROM cells GROUP BY ALL) GROUP BY split),
sc AS (SELECT v.day_id, v.split, v.targets, list_transform(range(1, 12), lambda j: CASE WHEN mx.m[j] = 0 THEN 0.0::DOUBLE ELSE v.features[j] / mx.m[j] END) AS s FROM v JOIN mx ON mx.split = v.split),
pts AS (SELECT day_id, s FROM sc WHERE split = 'train'),
firsts AS (SELECT day_id, s, (row_number() OVER (ORDER BY day_id) - 1)::INTEGER AS cl FROM pts ORDER BY day_id LIMIT 2),
ks AS (SELECT k FROM (VALUES (2)) t(k) WHERE k <= (SELECT count(*) FROM firsts)),
c0 AS (SELECT ks.k, f.cl, f.s AS c FROM ks JOIN firsts f ON f.cl < ks.k),
d1 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c0 c ON true),
a1 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d1) WHERE rn = 1),
n1 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a1 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c1 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c0 o LEFT JOIN n1 n USING (k, cl)),
d2 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c1 c ON true),
a2 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d2) WHERE rn = 1),
n2 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a2 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c2 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c1 o LEFT JOIN n2 n USING (k, cl)),
d3 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c2 c ON true),
a3 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d3) WHERE rn = 1),
n3 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a3 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c3 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c2 o LEFT JOIN n3 n USING (k, cl)),
d4 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c3 c ON true),
a4 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d4) WHERE rn = 1),
n4 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a4 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c4 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c3 o LEFT JOIN n4 n USING (k, cl)),
d5 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c4 c ON true),
a5 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d5) WHERE rn = 1),
n5 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a5 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c5 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c4 o LEFT JOIN n5 n USING (k, cl)),
d6 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c5 c ON true),
a6 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d6) WHERE rn = 1),
n6 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a6 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c6 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c5 o LEFT JOIN n6 n USING (k, cl)),
d7 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c6 c ON true),
a7 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d7) WHERE rn = 1),
n7 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a7 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c7 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c6 o LEFT JOIN n7 n USING (k, cl)),
d8 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c7 c ON true),
a8 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d8) WHERE rn = 1),
n8 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a8 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c8 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c7 o LEFT JOIN n8 n USING (k, cl)),
d9 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c8 c ON true),
a9 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d9) WHERE rn = 1),
n9 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a9 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c9 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c8 o LEFT JOIN n9 n USING (k, cl)),
d10 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c9 c ON true),
a10 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d10) WHERE rn = 1),
n10 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a10 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c10 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c9 o LEFT JOIN n10 n USING (k, cl)),
d11 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c10 c ON true),
a11 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d11) WHERE rn = 1),
n11 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a11 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c11 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c10 o LEFT JOIN n11 n USING (k, cl)),
d12 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c11 c ON true),
a12 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d12) WHERE rn = 1),
n12 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a12 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c12 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c11 o LEFT JOIN n12 n USING (k, cl)),
d13 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c12 c ON true),
a13 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d13) WHERE rn = 1),
n13 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a13 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c13 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c12 o LEFT JOIN n13 n USING (k, cl)),
d14 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c13 c ON true),
a14 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d14) WHERE rn = 1),
n14 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a14 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c14 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c13 o LEFT JOIN n14 n USING (k, cl)),
d15 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c14 c ON true),
a15 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d15) WHERE rn = 1),
n15 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a15 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c15 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c14 o LEFT JOIN n15 n USING (k, cl)),
d16 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c15 c ON true),
a16 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d16) WHERE rn = 1),
n16 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a16 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c16 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c15 o LEFT JOIN n16 n USING (k, cl)),
d17 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c16 c ON true),
a17 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d17) WHERE rn = 1),
n17 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a17 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c17 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c16 o LEFT JOIN n17 n USING (k, cl)),
d18 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c17 c ON true),
a18 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d18) WHERE rn = 1),
n18 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a18 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c18 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c17 o LEFT JOIN n18 n USING (k, cl)),
d19 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c18 c ON true),
a19 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d19) WHERE rn = 1),
n19 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a19 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c19 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c18 o LEFT JOIN n19 n USING (k, cl)),
d20 AS (SELECT c.k, p.day_id, p.s, c.cl, list_reduce(list_transform(range(1, 12), lambda j: (p.s[j] - c.c[j]) * (p.s[j] - c.c[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM pts p JOIN c19 c ON true),
a20 AS (SELECT k, day_id, s, cl FROM (SELECT *, row_number() OVER (PARTITION BY k, day_id ORDER BY d, cl) AS rn FROM d20) WHERE rn = 1),
n20 AS (SELECT k, cl, list(round(m, 9) ORDER BY j) AS c FROM (SELECT k, cl, t.j, avg(s[t.j]) AS m FROM a20 CROSS JOIN range(1, 12) t(j) GROUP BY k, cl, t.j) GROUP BY k, cl),
c20 AS (SELECT o.k, o.cl, coalesce(n.c, o.c) AS c FROM c19 o LEFT JOIN n20 n USING (k, cl)),
fin AS (SELECT k, (row_number() OVER (PARTITION BY k ORDER BY c) - 1)::INTEGER AS cluster, c AS center FROM c20),
dd AS (SELECT x.day_id, x.split, x.targets, x.s, f.cluster, list_reduce(list_transform(range(1, 12), lambda j: (x.s[j] - f.center[j]) * (x.s[j] - f.center[j])), lambda x, y: x + y, 0.0::DOUBLE) AS d FROM sc x JOIN fin f ON f.k = 2),
asg AS (SELECT day_id, split, targets, s, cluster FROM (SELECT *, row_number() OVER (PARTITION BY day_id ORDER BY d, cluster) AS rn FROM dd) WHERE rn = 1),
zz AS (SELECT day_id, split, targets, list_append(s, cluster::DOUBLE) AS z FROM asg),
mm AS (SELECT *, sqrt(list_reduce(list_transform(z, lambda x: x * x), lambda a, b: a + b, 0.0::DOUBLE)) AS m FROM zz),
top AS (SELECT max(m) AS top FROM mm ),
rr AS (SELECT mm.*, CASE WHEN top.top = 0 THEN 0.0 ELSE m / top.top END AS r FROM mm CROSS JOIN top),
prep AS (SELECT day_id, split, targets[1] AS label, targets, CASE WHEN m = 0 THEN list_transform(range(13), lambda i: 0.0::DOUBLE) ELSE list_transform(list_append(list_transform(z, lambda x: x / m), r), lambda y: y / sqrt(1 + r * r)) END AS features FROM rr)
SELECT day_id, CASE WHEN label >= 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS label, features FROM prep WHERE split = 'train' AND label IS NOT NULL AND NOT isnan(label)
