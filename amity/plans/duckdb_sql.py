"""DuckDB SQL for the batch jobs, used by the tests as an independent check.

Each constant is one complete query over the raw tables registered as views under
their own names (``adjacency_lines``, ``profile_lines``, ``friendship_changes``,
``pair_lookups``). The SQL works on edge rows with joins, ``row_number`` and
``string_agg``/``list`` where the Spark jobs use pivot expansion, arrays and struct
aggregates, so the two implementations share no logic.
"""

from __future__ import annotations


def _trim(expr: str) -> str:
    # Trim every character up to U+0020 from both ends.
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _valid(expr: str) -> str:
    digits = f"ltrim({expr}, '0')"
    return (f"(regexp_full_match({expr}, '[0-9]+') AND (length({digits}) < 19 OR "
            f"(length({digits}) = 19 AND {digits} <= '9223372036854775807')))")


def _value(expr: str) -> str:
    return f"CAST(CASE WHEN ltrim({expr}, '0') = '' THEN '0' ELSE ltrim({expr}, '0') END AS BIGINT)"


_ADJ_LINES = f"""
adj_text AS (
  SELECT DISTINCT file, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '\\t+$', ''), chr(9)) AS parts
  FROM adjacency_lines
),
adj_checked AS (
  SELECT file, line_no, line, parts,
         {_trim('parts[1]')} AS owner_text,
         list_filter(list_transform(string_split(coalesce(parts[2], ''), ','), lambda t: {_trim('t')}),
                     lambda t: t <> '') AS toks
  FROM adj_text
),
adj_status AS (
  SELECT file, line_no, line, owner_text, toks,
         CASE WHEN len(parts) <> 2 THEN 'field_count'
              WHEN NOT {_valid('owner_text')}
                   OR len(list_filter(toks, lambda t: NOT {_valid('t')})) > 0 THEN 'bad_id'
         END AS reason
  FROM adj_checked
),
edges AS (
  SELECT DISTINCT {_value('owner_text')} AS user_id, {_value('tok')} AS friend_id
  FROM (SELECT owner_text, unnest(toks) AS tok FROM adj_status WHERE reason IS NULL)
)"""

_PROFILES = f"""
prof_text AS (
  SELECT DISTINCT file, line_no, line, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
  FROM profile_lines
),
prof_rows AS (
  SELECT file, line_no, line, len(f) AS n_fields, {_trim('f[1]')} AS id_text,
         coalesce(f[2], '') AS first_name, coalesce(f[3], '') AS last_name,
         coalesce(f[4], '') AS street, coalesce(f[5], '') AS city,
         coalesce(f[6], '') AS state, coalesce(f[10], '') AS dob
  FROM prof_text
),
profiles AS (
  SELECT {_value('id_text')} AS user_id, first_name, last_name, street, city, state, dob
  FROM prof_rows WHERE {_valid('id_text')}
  QUALIFY row_number() OVER (PARTITION BY {_value('id_text')}
          ORDER BY first_name DESC, last_name DESC, street DESC, city DESC, state DESC, dob DESC) = 1
),
ages AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(y, '-?[0-9]+') THEN TRY_CAST(2018 - TRY_CAST(y AS INTEGER) AS INTEGER) END AS age
  FROM (SELECT user_id, {_trim("string_split(dob, '/')[3]")} AS y FROM profiles)
)"""

def _shared_over(edges: str) -> str:
    return f"""
reciprocal AS (
  SELECT e.user_id AS user_a, e.friend_id AS user_b
  FROM {edges} e JOIN {edges} r ON r.user_id = e.friend_id AND r.friend_id = e.user_id
  WHERE e.user_id < e.friend_id
),
shared AS (
  SELECT user_a, user_b, x.friend_id
  FROM reciprocal
  JOIN {edges} x ON x.user_id = user_a
  JOIN {edges} y ON y.user_id = user_b AND y.friend_id = x.friend_id
),
mutual AS (
  SELECT user_a, user_b, list(friend_id ORDER BY friend_id) AS mutual_friends,
         count(*) AS mutual_count
  FROM shared GROUP BY user_a, user_b
)"""


_SHARED = _shared_over("edges")

_YOUNGEST = """
friend_ages AS (
  SELECT e.friend_id AS user_id, e.user_id AS friend_id, a.age AS friend_age
  FROM edges e LEFT JOIN ages a ON a.user_id = e.user_id
),
per_user AS (
  SELECT user_id, friend_id, friend_age FROM friend_ages
  WHERE friend_age IS NOT NULL AND friend_age < 100
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY friend_age, friend_id) = 1
),
contacts AS (
  SELECT user_id, first_name || ' ' || last_name AS name,
         street || ', ' || city || ', ' || state AS address
  FROM profiles
),
youngest AS (
  SELECT coalesce(p.user_id, c.user_id) AS user_id, c.name, c.address, p.friend_id, p.friend_age
  FROM per_user p FULL JOIN contacts c ON p.user_id = c.user_id
)"""

_DETAILS = """
details AS (
  SELECT s.user_a, s.user_b,
         coalesce(list(p.first_name || ':' || p.state ORDER BY s.friend_id)
                  FILTER (WHERE p.state <> ''), []) AS labels
  FROM shared s LEFT JOIN profiles p ON p.user_id = s.friend_id
  GROUP BY s.user_a, s.user_b
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


READ_ADJACENCY_SQL = _with(_ADJ_LINES) + """
SELECT user_id, list(friend_id ORDER BY friend_id) AS friends FROM edges GROUP BY user_id"""

QUARANTINE_ADJACENCY_LINES_SQL = _with(_ADJ_LINES) + """
SELECT file, line_no, line, reason FROM adj_status WHERE reason IS NOT NULL"""

READ_PROFILES_SQL = _with(_PROFILES) + """
SELECT user_id, first_name, last_name, street, city, state, dob FROM profiles"""

QUARANTINE_PROFILE_LINES_SQL = _with(_PROFILES) + f"""
SELECT file, line_no, line,
       CASE WHEN NOT {_valid('id_text')} THEN 'bad_id'
            WHEN n_fields < 10 THEN 'short' ELSE 'long' END AS reason
FROM prof_rows WHERE NOT {_valid('id_text')} OR n_fields <> 10"""

FRIEND_EDGES_SQL = _with(_ADJ_LINES) + """
SELECT user_id, friend_id FROM edges"""

CANONICAL_PAIRS_SQL = _with(_ADJ_LINES) + """
SELECT user_id, friend_id, least(user_id, friend_id) AS user_a,
       greatest(user_id, friend_id) AS user_b FROM edges"""

RECIPROCAL_PAIRS_SQL = _with(_ADJ_LINES, _SHARED) + """,
sets AS (SELECT user_id, list(friend_id ORDER BY friend_id) AS friends FROM edges GROUP BY user_id)
SELECT r.user_a, r.user_b, sa.friends AS friends_a, sb.friends AS friends_b
FROM reciprocal r JOIN sets sa ON sa.user_id = r.user_a JOIN sets sb ON sb.user_id = r.user_b"""

INTERSECT_FRIEND_LISTS_SQL = _with(_ADJ_LINES, _SHARED) + """
SELECT r.user_a, r.user_b, coalesce(m.mutual_friends, []) AS mutual_friends,
       coalesce(m.mutual_count, 0) AS mutual_count
FROM reciprocal r LEFT JOIN mutual m ON m.user_a = r.user_a AND m.user_b = r.user_b"""

MUTUAL_FRIENDS_SQL = _with(_ADJ_LINES, _SHARED) + """
SELECT user_a, user_b, mutual_friends, mutual_count FROM mutual"""

TOP_MUTUAL_PAIRS_SQL = _with(_ADJ_LINES, _SHARED) + """
SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank,
       user_a, user_b, mutual_friends, mutual_count
FROM mutual ORDER BY mutual_count DESC, user_a, user_b LIMIT 10"""

MUTUAL_FRIENDS_REPORT_SQL = _with(_ADJ_LINES, _SHARED) + """
SELECT user_a || ',' || user_b || chr(9) ||
       list_aggr(list_transform(mutual_friends, lambda x: CAST(x AS VARCHAR) || ','), 'string_agg', '') AS line
FROM mutual"""

TOP_PAIRS_REPORT_SQL = _with(_ADJ_LINES, _SHARED) + """,
top AS (
  SELECT CAST(row_number() OVER (ORDER BY mutual_count DESC, user_a, user_b) AS INTEGER) AS rank, *
  FROM mutual ORDER BY mutual_count DESC, user_a, user_b LIMIT 10
)
SELECT rank, 1 AS line_no, user_a || ',' || user_b || chr(9) || ':' || chr(9) ||
       list_aggr(list_transform(mutual_friends, lambda x: CAST(x AS VARCHAR) || ','), 'string_agg', '') AS line
FROM top
UNION ALL
SELECT rank, 2 AS line_no, chr(9) || mutual_count AS line FROM top"""

MUTUAL_FRIENDS_TEXT_ORDER_SQL = _with(_ADJ_LINES, _SHARED) + """
SELECT user_a, user_b,
       row_number() OVER (ORDER BY CAST(user_a || ',' || user_b AS BLOB)) AS position
FROM mutual"""

PROFILE_AGES_SQL = _with(_PROFILES) + """
SELECT user_id, age FROM ages"""

PROFILE_CONTACTS_SQL = _with(_PROFILES) + """
SELECT user_id, first_name || ' ' || last_name AS name,
       street || ', ' || city || ', ' || state AS address FROM profiles"""

FRIEND_AGES_SQL = _with(_ADJ_LINES, _PROFILES, _YOUNGEST) + """
SELECT user_id, friend_id, friend_age FROM friend_ages"""

YOUNGEST_FRIEND_PER_USER_SQL = _with(_ADJ_LINES, _PROFILES, _YOUNGEST) + """
SELECT user_id, friend_id, friend_age FROM per_user"""

YOUNGEST_WITH_CONTACTS_SQL = _with(_ADJ_LINES, _PROFILES, _YOUNGEST) + """
SELECT user_id, name, address, friend_id, friend_age FROM youngest"""

TOP_USERS_BY_YOUNGEST_FRIEND_SQL = _with(_ADJ_LINES, _PROFILES, _YOUNGEST) + """
SELECT CAST(row_number() OVER (ORDER BY friend_age DESC, user_id) AS INTEGER) AS rank,
       user_id, name, address, friend_id, friend_age
FROM youngest WHERE name IS NOT NULL AND friend_age IS NOT NULL
ORDER BY friend_age DESC, user_id LIMIT 10"""

YOUNGEST_FRIEND_REPORT_SQL = _with(_ADJ_LINES, _PROFILES, _YOUNGEST) + """
SELECT CAST(row_number() OVER (ORDER BY friend_age DESC, user_id) AS INTEGER) AS rank,
       'User:' || chr(9) || user_id || chr(9) || 'UserName:' || chr(9) || name || chr(9) ||
       'Address:' || chr(9) || address || chr(9) || 'Friend:' || chr(9) || friend_id || chr(9) ||
       'Friend''s Age:' || chr(9) || friend_age AS line
FROM youngest WHERE name IS NOT NULL AND friend_age IS NOT NULL
ORDER BY friend_age DESC, user_id LIMIT 10"""

ALL_PAIR_DETAILS_SQL = _with(_ADJ_LINES, _PROFILES, _SHARED, _DETAILS) + """
SELECT user_a, user_b, labels FROM details"""

PAIR_DETAILS_REPORT_SQL = _with(_ADJ_LINES, _PROFILES, _SHARED, _DETAILS) + """
SELECT user_a, user_b, user_a || ',' || user_b || chr(9) || '[' || array_to_string(labels, ', ') || ']' AS line
FROM details"""

BATCH_PAIR_DETAILS_SQL = _with(_ADJ_LINES, _PROFILES, _SHARED, _DETAILS) + """
SELECT q.request_id, q.requested_at,
       CASE WHEN q.user2 IS NOT NULL THEN least(q.user1, q.user2) END AS user_a,
       CASE WHEN q.user2 IS NOT NULL THEN greatest(q.user1, q.user2) END AS user_b,
       d.user_a IS NOT NULL AS found, d.labels
FROM pair_lookups q
LEFT JOIN details d ON q.user2 IS NOT NULL
     AND d.user_a = least(q.user1, q.user2) AND d.user_b = greatest(q.user1, q.user2)"""

ONE_WAY_EDGES_SQL = _with(_ADJ_LINES) + """
SELECT e.user_id, e.friend_id FROM edges e
WHERE e.user_id <> e.friend_id
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)"""

DANGLING_FRIEND_REFERENCES_SQL = _with(_ADJ_LINES, _PROFILES) + """
SELECT friend_id AS user_id, count(DISTINCT user_id) AS listed_by FROM edges
WHERE friend_id NOT IN (SELECT user_id FROM profiles) GROUP BY friend_id"""

USERS_WITHOUT_LISTS_SQL = _with(_ADJ_LINES, _PROFILES) + """
SELECT p.user_id, (SELECT count(DISTINCT e.user_id) FROM edges e WHERE e.friend_id = p.user_id) AS listed_by
FROM profiles p WHERE p.user_id NOT IN (SELECT user_id FROM edges)"""

DUPLICATE_PROFILES_SQL = _with(_PROFILES) + f""",
accepted AS (
  SELECT {_value('id_text')} AS user_id, file, line_no, regexp_replace(line, '\\r$', '') AS text
  FROM prof_rows WHERE {_valid('id_text')}
)
SELECT a.user_id, count(DISTINCT (a.file, a.line_no)) AS lines, count(DISTINCT a.text) AS distinct_lines,
       any_value(p.first_name) AS first_name, any_value(p.street) AS street
FROM accepted a JOIN profiles p ON p.user_id = a.user_id
GROUP BY a.user_id HAVING count(DISTINCT a.text) >= 2"""


# -- graph statistics ---------------------------------------------------------------------

_NBR = """
nbr AS (
  SELECT user_a AS user_id, user_b AS friend_id FROM reciprocal
  UNION ALL SELECT user_b, user_a FROM reciprocal
),
tri AS (
  SELECT a.user_id AS u, a.friend_id AS v, b.friend_id AS w
  FROM nbr a JOIN nbr b ON b.user_id = a.friend_id
  JOIN nbr c ON c.user_id = b.friend_id AND c.friend_id = a.user_id
  WHERE a.user_id < a.friend_id AND a.friend_id < b.friend_id
),
tri_per_user AS (
  SELECT d.user_id, d.degree, coalesce(t.c, 0) AS triangles
  FROM (SELECT user_id, count(*) AS degree FROM nbr GROUP BY user_id) d
  LEFT JOIN (SELECT x AS user_id, count(*) AS c FROM
             (SELECT u AS x FROM tri UNION ALL SELECT v FROM tri UNION ALL SELECT w FROM tri)
             GROUP BY x) t ON t.user_id = d.user_id
),
stats AS (
  SELECT i.user_id, coalesce(o.c, 0) AS out_degree, coalesce(n.c, 0) AS in_degree,
         coalesce(m.c, 0) AS mutual_degree
  FROM (SELECT user_id FROM edges UNION SELECT friend_id FROM edges) i
  LEFT JOIN (SELECT user_id, count(*) AS c FROM edges GROUP BY user_id) o ON o.user_id = i.user_id
  LEFT JOIN (SELECT friend_id AS user_id, count(*) AS c FROM edges WHERE user_id <> friend_id
             GROUP BY friend_id) n ON n.user_id = i.user_id
  LEFT JOIN (SELECT user_id, count(*) AS c FROM nbr GROUP BY user_id) m ON m.user_id = i.user_id
),
two_step AS (
  SELECT a.user_id, b.friend_id AS other_id, count(*) AS via
  FROM nbr a JOIN nbr b ON b.user_id = a.friend_id
  WHERE b.friend_id <> a.user_id GROUP BY a.user_id, b.friend_id
)"""

_GRAPH = _with(_ADJ_LINES, _SHARED, _NBR)

DEGREE_STATS_SQL = _GRAPH + """
SELECT user_id, out_degree, in_degree, mutual_degree FROM stats"""

DEGREE_DISTRIBUTION_SQL = _GRAPH + """
SELECT kind, degree, count(*) AS users FROM (
  SELECT 'out' AS kind, out_degree AS degree FROM stats
  UNION ALL SELECT 'in', in_degree FROM stats
  UNION ALL SELECT 'mutual', mutual_degree FROM stats)
GROUP BY kind, degree"""

TOP_LISTED_USERS_SQL = _GRAPH + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, user_id) AS INTEGER) AS rank, user_id, in_degree
FROM stats ORDER BY in_degree DESC, user_id LIMIT 10"""

TRIANGLE_COUNT_PER_USER_SQL = _GRAPH + """
SELECT user_id, triangles FROM tri_per_user"""

GLOBAL_TRIANGLE_COUNT_SQL = _GRAPH + """
SELECT (SELECT count(*) FROM tri) AS triangles, (SELECT count(*) FROM reciprocal) AS mutual_pairs"""

CLUSTERING_COEFFICIENT_SQL = _GRAPH + """
SELECT user_id, degree, 2.0 * triangles / (degree * (degree - 1)) AS coefficient
FROM tri_per_user WHERE degree >= 2"""

JACCARD_SIMILARITY_SQL = _GRAPH + """,
deg AS (SELECT user_id, count(*) AS d FROM edges GROUP BY user_id)
SELECT r.user_a, r.user_b, coalesce(m.mutual_count, 0) AS shared,
       da.d + db.d - coalesce(m.mutual_count, 0) AS combined,
       CAST(coalesce(m.mutual_count, 0) AS DOUBLE) / (da.d + db.d - coalesce(m.mutual_count, 0)) AS jaccard
FROM reciprocal r LEFT JOIN mutual m ON m.user_a = r.user_a AND m.user_b = r.user_b
JOIN deg da ON da.user_id = r.user_a JOIN deg db ON db.user_id = r.user_b"""

FRIENDS_OF_FRIENDS_COUNT_SQL = _GRAPH + """
SELECT d.user_id, coalesce(f.c, 0) AS fof_count
FROM (SELECT DISTINCT user_id FROM nbr) d
LEFT JOIN (SELECT t.user_id, count(*) AS c FROM two_step t
           WHERE NOT EXISTS (SELECT 1 FROM nbr n WHERE n.user_id = t.user_id AND n.friend_id = t.other_id)
           GROUP BY t.user_id) f ON f.user_id = d.user_id"""

FRIEND_RECOMMENDATIONS_SQL = _GRAPH + """,
cand AS (
  SELECT t.user_id, t.other_id AS candidate_id, t.via AS mutual_count FROM two_step t
  WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = t.user_id AND e.friend_id = t.other_id)
    AND NOT EXISTS (SELECT 1 FROM nbr n WHERE n.user_id = t.user_id AND n.friend_id = t.other_id)
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, candidate_id, mutual_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
  FROM cand) WHERE rank <= 10"""

BEST_FRIEND_PER_USER_SQL = _GRAPH + """
SELECT user_id, other AS best_friend_id, mutual_count FROM (
  SELECT user_a AS user_id, user_b AS other, mutual_count FROM mutual
  UNION ALL SELECT user_b, user_a, mutual_count FROM mutual)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, other) = 1"""

_PEOPLE = _with(_ADJ_LINES, _PROFILES, _SHARED, _NBR)

AGE_DISTRIBUTION_BY_STATE_SQL = _with(_PROFILES) + """
SELECT p.state, count(*) AS users, count(a.age) AS aged_users, min(a.age) AS min_age,
       max(a.age) AS max_age, avg(a.age) AS avg_age
FROM profiles p JOIN ages a ON a.user_id = p.user_id
WHERE p.state <> '' GROUP BY p.state"""

FRIEND_AGE_GAP_PER_USER_SQL = _PEOPLE + """
SELECT n.user_id, count(*) AS friends_with_age, avg(abs(au.age - av.age)) AS avg_age_gap
FROM nbr n JOIN ages au ON au.user_id = n.user_id JOIN ages av ON av.user_id = n.friend_id
WHERE au.age IS NOT NULL AND av.age IS NOT NULL GROUP BY n.user_id"""

CROSS_STATE_FRIENDSHIPS_SQL = _PEOPLE + """
SELECT least(pa.state, pb.state) AS state_1, greatest(pa.state, pb.state) AS state_2, count(*) AS pairs
FROM reciprocal r JOIN profiles pa ON pa.user_id = r.user_a JOIN profiles pb ON pb.user_id = r.user_b
WHERE pa.state <> '' AND pb.state <> '' GROUP BY 1, 2"""


# -- change log -----------------------------------------------------------------------------

_CHANGES = f"""
ev AS (
  SELECT DISTINCT event_id, user_id, friend_id, action, event_time, ingest_time FROM friendship_changes
),
ev_checked AS (
  SELECT *, CASE WHEN action IS NULL OR lower({_trim('action')}) NOT IN ('add', 'remove') THEN 'bad_action'
                 WHEN friend_id IS NULL THEN 'null_friend'
                 WHEN friend_id = user_id THEN 'self' END AS reason
  FROM ev
),
clean AS (
  SELECT event_id, user_id, friend_id, lower({_trim('action')}) AS action, event_time, ingest_time
  FROM ev_checked WHERE reason IS NULL
),
latest AS (
  SELECT user_id, friend_id, action FROM clean
  QUALIFY row_number() OVER (PARTITION BY user_id, friend_id ORDER BY event_time DESC, event_id DESC) = 1
),
cur AS (
  SELECT user_id, friend_id FROM edges e
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.user_id = e.user_id AND l.friend_id = e.friend_id)
  UNION SELECT user_id, friend_id FROM latest WHERE action = 'add'
)"""

CLEAN_FRIENDSHIP_CHANGES_SQL = _with(_ADJ_LINES, _CHANGES) + """
SELECT event_id, user_id, friend_id, action, event_time, ingest_time FROM clean"""

FRIENDSHIP_CHANGE_QUARANTINE_SQL = _with(_ADJ_LINES, _CHANGES) + """
SELECT event_id, user_id, friend_id, action, reason FROM ev_checked WHERE reason IS NOT NULL"""

LATE_FRIENDSHIP_CHANGES_SQL = _with(_ADJ_LINES, _CHANGES) + """
SELECT event_id, user_id, event_time, ingest_time,
       (epoch_us(ingest_time) - epoch_us(event_time)) // 1000000 AS lateness_seconds
FROM clean WHERE epoch_us(ingest_time) - epoch_us(event_time) > CAST(48 AS BIGINT) * 3600 * 1000000"""

APPLY_FRIENDSHIP_CHANGES_SQL = _with(_ADJ_LINES, _CHANGES) + """
SELECT user_id, list(friend_id ORDER BY friend_id) AS friends FROM cur GROUP BY user_id"""

CURRENT_MUTUAL_FRIENDS_SQL = _with(_ADJ_LINES, _CHANGES, _shared_over("cur")) + """
SELECT user_a, user_b, mutual_friends, mutual_count FROM mutual"""

WRITE_ADJACENCY_TEXT_SQL = _with(_ADJ_LINES, _CHANGES) + """
SELECT user_id, user_id || chr(9) || string_agg(CAST(friend_id AS VARCHAR), ',' ORDER BY friend_id) AS line
FROM cur GROUP BY user_id"""

TRIANGLE_CLOSING_ADDS_SQL = _with(_ADJ_LINES, _SHARED, _NBR, _CHANGES) + """,
adds AS (
  SELECT a.event_id, CAST(a.event_time AS DATE) AS day,
         NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = a.user_id AND e.friend_id = a.friend_id)
         AND EXISTS (SELECT 1 FROM two_step t WHERE t.user_id = a.user_id AND t.other_id = a.friend_id)
         AS closes
  FROM clean a WHERE a.action = 'add'
)
SELECT day, count(*) AS adds, count(*) FILTER (WHERE closes) AS closing_adds,
       CAST(count(*) FILTER (WHERE closes) AS DOUBLE) / count(*) AS closing_share
FROM adds GROUP BY day"""

WRITE_FRIEND_AGES_TEXT_SQL = _with(_ADJ_LINES, _PROFILES, _YOUNGEST) + """
SELECT user_id || chr(9) || friend_id || chr(9) || coalesce(CAST(friend_age AS VARCHAR), '') AS line
FROM friend_ages"""

DAILY_FRIENDSHIP_ACTIVITY_SQL = _with(_ADJ_LINES, _CHANGES) + """
SELECT CAST(event_time AS DATE) AS day,
       count(*) FILTER (WHERE action = 'add') AS adds,
       count(*) FILTER (WHERE action = 'remove') AS removes,
       count(DISTINCT user_id) AS active_users
FROM clean WHERE epoch_us(ingest_time) - epoch_us(event_time) <= CAST(48 AS BIGINT) * 3600 * 1000000
GROUP BY 1"""

ACTIVITY_SESSIONS_SQL = _with(_ADJ_LINES, _CHANGES) + """,
timely AS (
  SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS pause
  FROM clean WHERE epoch_us(ingest_time) - epoch_us(event_time) <= CAST(48 AS BIGINT) * 3600 * 1000000
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause > 1800000000) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session
  FROM timely
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) FILTER (WHERE action = 'add') AS adds, count(*) FILTER (WHERE action = 'remove') AS removes
FROM numbered GROUP BY user_id, session"""

LOOKUP_ANSWERS_AT_REQUEST_TIME_SQL = _with(_ADJ_LINES, _CHANGES) + """,
asked AS (
  SELECT request_id, requested_at, CASE WHEN user2 IS NOT NULL THEN least(user1, user2) END AS user_a,
         CASE WHEN user2 IS NOT NULL THEN greatest(user1, user2) END AS user_b
  FROM pair_lookups
),
sides AS (SELECT request_id, requested_at, user_a AS user_id FROM asked UNION SELECT request_id, requested_at, user_b FROM asked),
told AS (
  SELECT s.request_id, s.user_id, c.friend_id, arg_max(c.action, (c.event_time, c.event_id)) AS action
  FROM sides s JOIN clean c ON c.user_id = s.user_id AND c.event_time <= s.requested_at GROUP BY ALL
),
listed AS (
  SELECT request_id, user_id, friend_id FROM told WHERE action = 'add'
  UNION ALL
  SELECT s.request_id, s.user_id, e.friend_id FROM sides s JOIN edges e USING (user_id)
  WHERE NOT EXISTS (SELECT 1 FROM told t WHERE t.request_id = s.request_id AND t.user_id = s.user_id AND t.friend_id = e.friend_id)
),
linked AS (
  SELECT a.request_id FROM asked a JOIN listed x ON x.request_id = a.request_id AND x.user_id = a.user_a AND x.friend_id = a.user_b
  JOIN listed y ON y.request_id = a.request_id AND y.user_id = a.user_b AND y.friend_id = a.user_a WHERE a.user_a < a.user_b
),
common AS (
  SELECT a.request_id, list(x.friend_id ORDER BY x.friend_id) AS friends
  FROM asked a JOIN listed x ON x.request_id = a.request_id AND x.user_id = a.user_a
  JOIN listed y ON y.request_id = a.request_id AND y.user_id = a.user_b AND y.friend_id = x.friend_id GROUP BY 1
)
SELECT a.request_id, a.requested_at, a.user_a, a.user_b, l.request_id IS NOT NULL AS connected,
       CASE WHEN l.request_id IS NOT NULL THEN coalesce(c.friends, []) END AS mutual_friends
FROM asked a LEFT JOIN linked l USING (request_id) LEFT JOIN common c USING (request_id)"""
