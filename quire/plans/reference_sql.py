"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each constant computes the same rows as the job of the same name over tables
registered as views under their names. Tests run both and compare. The SQL is a
direct, unoptimized statement of the rules -- tokens by ``unnest``, phrases by
position arithmetic -- so it checks the Spark plans rather than mirroring them.
DuckDB's ``lower`` maps 'İ' to 'i' and never produces a final 'ς', so LOWER below
first spells those two mappings out, as Unicode full case mapping defines them.
"""

from __future__ import annotations

WS = r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
TOKEN = f"[^{WS}]+"


def _lower(x: str) -> str:
    return (
        f"lower(regexp_replace(regexp_replace({x}, 'İ', 'i' || chr(775), 'g'), "
        f"'(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
    )


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{WS}]+|[{WS}]+$', '', 'g')"


def _natural_key(x: str) -> str:
    runs = (
        f"list_concat(CASE WHEN regexp_matches({x}, '^[0-9]') THEN [''] ELSE [] END, "
        f"regexp_extract_all({x}, '[0-9]+|[^0-9]+'), "
        f"CASE WHEN regexp_matches({x}, '[0-9]$') THEN [''] ELSE [] END)"
    )
    return (
        f"list_transform({runs}, lambda r: {{'n': CASE WHEN regexp_full_match(r, '[0-9]+') "
        f"THEN length(ltrim(r, '0')) ELSE 0 END, 's': CASE WHEN regexp_full_match(r, '[0-9]+') "
        f"THEN ltrim(r, '0') ELSE lower(r) END}})"
    )


DOCS = (
    "docs AS (SELECT doc_name, content AS text FROM text_files "
    "WHERE suffix(doc_name, '.txt') AND NOT starts_with(doc_name, '_') AND NOT starts_with(doc_name, '.'))"
)
TOKS = (
    "tl AS (SELECT doc_name, regexp_extract_all(" + _lower("text") + f", '{TOKEN}') AS t FROM docs), "
    "toks AS (SELECT doc_name, unnest(t) AS term, unnest(generate_series(1, len(t))) AS pos FROM tl)"
)
POSTINGS = (
    "postings AS (SELECT term, doc_name, list_sort(list(pos)) AS positions, count(*)::INTEGER AS tf "
    "FROM toks GROUP BY term, doc_name)"
)
STATS = (
    "n AS (SELECT count(DISTINCT doc_name) AS n FROM postings), "
    "stats AS (SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, log10((SELECT n FROM n) / count(*)) AS idf "
    "FROM postings GROUP BY term)"
)
WEIGHTS = (
    "w AS (SELECT p.term, p.doc_name, p.tf, 1 + log10(p.tf) AS log_tf, s.idf, (1 + log10(p.tf)) * s.idf AS tf_idf "
    "FROM postings p JOIN stats s USING (term)), "
    "norms AS (SELECT doc_name, sqrt(sum(tf_idf * tf_idf)) AS norm FROM w GROUP BY doc_name), "
    "nw AS (SELECT w.*, CASE WHEN norm > 0 THEN tf_idf / norm ELSE 0 END AS normalized FROM w JOIN norms USING (doc_name))"
)
INDEX = ", ".join([DOCS, TOKS, POSTINGS, STATS, WEIGHTS])


def clauses(source: str, key: str = "query_id") -> str:
    """CTEs parts..clauses over ``source`` (a table or CTE with ``key`` and ``query``)."""
    split = "string_split(query, ' AND ')"
    return (
        f"parts AS (SELECT {key}, unnest({split}) AS part, unnest(generate_series(1, len({split}))) AS clause_id "
        f"FROM {source} WHERE query IS NOT NULL), "
        f"stripped AS (SELECT {key}, clause_id, {_strip('part')} AS s FROM parts), "
        f"flagged AS (SELECT {key}, clause_id, starts_with(s, 'NOT ') AS negated, "
        f"CASE WHEN starts_with(s, 'NOT ') THEN {_strip('s[5:]')} ELSE s END AS body FROM stripped), "
        f"ph AS (SELECT {key}, clause_id::INTEGER AS clause_id, negated, "
        f"regexp_replace(body, '^[''\"]+|[''\"]+$', '', 'g') AS phrase FROM flagged), "
        f"clauses AS (SELECT *, regexp_extract_all({_lower('phrase')}, '{TOKEN}') AS terms FROM ph)"
    )


def matches(key: str = "query_id") -> str:
    """CTEs ct..bnot: phrase matches per clause, then AND and AND NOT per query."""
    return (
        f"ct AS (SELECT {key}, clause_id, negated, len(terms) AS k, unnest(terms) AS term, "
        f"unnest(generate_series(0, len(terms) - 1)) AS off FROM clauses WHERE len(terms) > 0), "
        f"hits AS (SELECT ct.{key}, ct.clause_id, ct.negated, ct.k, t.doc_name, t.pos - ct.off AS start, count(*) AS c "
        f"FROM ct JOIN toks t USING (term) GROUP BY ALL), "
        f"pm AS (SELECT DISTINCT {key}, clause_id, negated, doc_name FROM hits WHERE c = k), "
        f"need AS (SELECT {key}, count(*) AS need, min(len(terms)) AS shortest FROM clauses WHERE NOT negated GROUP BY {key}), "
        f"band AS (SELECT pm.{key}, doc_name FROM pm JOIN need USING ({key}) WHERE NOT negated AND shortest > 0 "
        f"GROUP BY pm.{key}, doc_name, need HAVING count(DISTINCT clause_id) = need), "
        f"bnot AS (SELECT * FROM band b WHERE NOT EXISTS (SELECT 1 FROM pm WHERE pm.negated "
        f"AND pm.{key} = b.{key} AND pm.doc_name = b.doc_name))"
    )


def query_vectors(key: str = "query_id") -> str:
    return (
        f"qt AS (SELECT {key}, unnest(terms) AS term FROM clauses WHERE NOT negated), "
        f"qtf AS (SELECT {key}, term, count(*)::INTEGER AS tf FROM qt GROUP BY ALL), "
        f"qw AS (SELECT q.{key}, q.term, q.tf, 1 + log10(q.tf) AS log_tf, coalesce(s.idf, 0) AS idf, "
        f"(1 + log10(q.tf)) * coalesce(s.idf, 0) AS tf_idf FROM qtf q LEFT JOIN stats s USING (term)), "
        f"qv AS (SELECT *, sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY {key})) AS q_norm FROM qw), "
        f"qvec AS (SELECT {key}, term, tf, log_tf, idf, tf_idf, q_norm, "
        f"CASE WHEN q_norm > 0 THEN tf_idf / q_norm ELSE 0 END AS normalized FROM qv)"
    )


def ranked(key: str = "query_id") -> str:
    return (
        f"sc AS (SELECT m.{key}, m.doc_name, sum(q.normalized * coalesce(nw.normalized, 0)) AS score "
        f"FROM bnot m JOIN qvec q USING ({key}) LEFT JOIN nw ON nw.term = q.term AND nw.doc_name = m.doc_name "
        f"GROUP BY ALL), "
        f"rk AS (SELECT {key}, doc_name, score, (row_number() OVER (PARTITION BY {key} "
        f"ORDER BY round(score, 9) DESC, {_natural_key('doc_name')}, doc_name))::INTEGER AS rank FROM sc)"
    )


SEARCHES = (
    "searches AS (SELECT query_id, any_value(query) AS query, any_value(user_id) AS user_id, "
    "any_value(issued_at) AS issued_at, any_value(arrived_at) AS arrived_at, count(*) AS copies "
    "FROM search_log GROUP BY query_id)"
)

READ_CORPUS = f"WITH {DOCS} SELECT doc_name, text FROM docs"
TOKENIZE = f"WITH {DOCS}, {TOKS} SELECT doc_name, pos::INTEGER AS pos, term FROM toks"
BUILD_POSITIONAL_INDEX = f"WITH {DOCS}, {TOKS}, {POSTINGS} SELECT term, doc_name, positions, tf FROM postings"
INVERTED_INDEX = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS} SELECT term, list_sort(list({{'doc_name': doc_name, 'positions': positions}})) "
    "AS postings FROM postings GROUP BY term"
)
DOC_CATALOG = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, d AS (SELECT DISTINCT doc_name FROM postings) "
    "SELECT doc_name, 'd' || replace(doc_name, '.txt', '') AS label, "
    f"(row_number() OVER (ORDER BY {_natural_key('doc_name')}, doc_name))::BIGINT AS sort_rank FROM d"
)
TERM_STATS = f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS} SELECT term, df, cf, idf FROM stats"
TERM_WEIGHTS = f"WITH {INDEX} SELECT term, doc_name, tf, log_tf, idf, tf_idf, normalized FROM nw"
DOC_NORMS = f"WITH {INDEX} SELECT doc_name, norm FROM norms"
COLLECTION_STATS = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, per AS (SELECT doc_name, len(t) AS n FROM tl) SELECT "
    "(SELECT count(*) FROM text_files)::BIGINT AS files, (SELECT count(*) FROM per)::BIGINT AS documents, "
    "(SELECT count(*) FROM per WHERE n > 0)::BIGINT AS indexed_documents, "
    "(SELECT coalesce(sum(n), 0) FROM per)::BIGINT AS tokens, "
    "(SELECT count(DISTINCT term) FROM postings)::BIGINT AS terms, (SELECT count(*) FROM postings)::BIGINT AS postings, "
    "(SELECT coalesce(max(n), 0) FROM per)::BIGINT AS longest_document_tokens, "
    "(SELECT count(*) FROM per WHERE n = 0)::BIGINT AS empty_documents"
)
DOC_STATS = (
    f"WITH {INDEX}, per AS (SELECT doc_name, sum(tf) AS tokens, count(*) AS distinct_terms, max(tf) AS max_tf "
    "FROM postings GROUP BY doc_name) SELECT d.doc_name, coalesce(tokens, 0)::BIGINT AS tokens, "
    "coalesce(distinct_terms, 0)::BIGINT AS distinct_terms, coalesce(max_tf, 0)::INTEGER AS max_tf, norm "
    "FROM docs d LEFT JOIN per USING (doc_name) LEFT JOIN norms USING (doc_name)"
)
TOP_TERMS_BY_DF = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, r AS (SELECT *, row_number() OVER "
    "(ORDER BY df DESC, cf DESC, term) AS rank FROM stats) SELECT rank::INTEGER AS rank, term, df, cf, idf, "
    "df / (SELECT n FROM n) AS share FROM r WHERE rank <= 100"
)
PARSE_QUERIES = (
    f"WITH {SEARCHES}, {clauses('searches')} SELECT query_id, clause_id, negated, phrase, terms FROM clauses"
)
PHRASE_MATCH = (
    f"WITH {DOCS}, {TOKS}, {clauses('query_set')}, {matches()} SELECT query_id, clause_id, doc_name FROM pm"
)
TERM_MATCH = (
    f"WITH {DOCS}, {TOKS}, {clauses('query_set')}, "
    "cw AS (SELECT DISTINCT query_id, clause_id, unnest(terms) AS term FROM clauses WHERE len(terms) > 0), "
    "k AS (SELECT query_id, clause_id, count(*) AS k FROM cw GROUP BY ALL), "
    "dt AS (SELECT DISTINCT doc_name, term FROM toks) "
    "SELECT cw.query_id, cw.clause_id, dt.doc_name FROM cw JOIN dt USING (term) JOIN k USING (query_id, clause_id) "
    "GROUP BY cw.query_id, cw.clause_id, dt.doc_name, k.k HAVING count(*) = k.k"
)
BOOLEAN_AND = f"WITH {DOCS}, {TOKS}, {clauses('query_set')}, {matches()} SELECT query_id, doc_name FROM band"
BOOLEAN_NOT = f"WITH {DOCS}, {TOKS}, {clauses('query_set')}, {matches()} SELECT query_id, doc_name FROM bnot"
QUERY_VECTOR = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, {clauses('query_set')}, {query_vectors()} "
    "SELECT query_id, term, tf, log_tf, idf, tf_idf, q_norm, normalized FROM qvec"
)
TERM_POSTINGS_LOOKUP = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, {clauses('query_set')}, "
    "qt AS (SELECT DISTINCT unnest(terms) AS term FROM clauses) "
    "SELECT p.term, p.doc_name, p.positions, p.tf, s.df FROM postings p JOIN qt USING (term) JOIN stats s USING (term)"
)
SEARCH_QUERY_SET = (
    f"WITH {INDEX}, {clauses('query_set')}, {matches()}, {query_vectors()}, {ranked()} "
    "SELECT query_id, doc_name, score, rank FROM rk"
)
SEARCH_LOG_BATCH = (
    f"WITH {INDEX}, {SEARCHES}, {clauses('searches')}, {matches()}, {query_vectors()}, {ranked()} "
    "SELECT query_id, doc_name, score, rank FROM rk"
)
SEARCH_TOP_K = SEARCH_LOG_BATCH + " WHERE rank <= 10"
TOP_QUERIES = (
    f"WITH {SEARCHES}, c AS (SELECT query, count(*) AS searches, count(DISTINCT user_id) AS users "
    "FROM searches WHERE query IS NOT NULL GROUP BY query), "
    "r AS (SELECT *, row_number() OVER (ORDER BY searches DESC, query) AS rank FROM c) "
    "SELECT rank::INTEGER AS rank, query, searches, users FROM r WHERE rank <= 100"
)
CONSENSUS_JUDGMENTS = (
    "WITH j AS (SELECT DISTINCT * FROM judgments WHERE grade IS NOT NULL), "
    "l AS (SELECT query_id, doc_name, judge_id, arg_max(grade, (judged_at, judgment_id)) AS grade "
    "FROM j GROUP BY ALL) SELECT query_id, doc_name, avg(grade) AS grade, count(*) AS judges, "
    "(max(grade) - min(grade))::INTEGER AS spread FROM l GROUP BY query_id, doc_name"
)
CORPUS_VALIDATION = (
    "WITH r AS (SELECT doc_name, list_sort(list_filter([CASE WHEN contains(doc_name, ': ') OR contains(doc_name, ' ; ') "
    "THEN 'bad_name' END, CASE WHEN content <> '' AND NOT regexp_matches(content, '" + TOKEN + "') THEN 'blank' END, "
    "CASE WHEN content = '' THEN 'empty' END, CASE WHEN starts_with(doc_name, '_') OR starts_with(doc_name, '.') "
    "THEN 'hidden' END, CASE WHEN NOT suffix(doc_name, '.txt') THEN 'not_txt' END, "
    "CASE WHEN size_bytes <> octet_length(encode(content)) THEN 'size_mismatch' END], lambda x: x IS NOT NULL)) AS reasons "
    "FROM text_files) SELECT doc_name, reasons FROM r WHERE len(reasons) > 0"
)

# The folder after the change feed: latest version per name wins, deletes remove.
SNAPSHOT = (
    "v AS (SELECT doc_name, content, modified_at AS version_at, 0 AS kind, NULL::BIGINT AS change_id, "
    "'snapshot' AS action FROM text_files UNION ALL SELECT DISTINCT doc_name, content, changed_at, 1, change_id, "
    "action FROM file_changes), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY version_at DESC, kind DESC, "
    "change_id DESC) AS rn FROM v), "
    "snap AS (SELECT doc_name, content, version_at, change_id FROM r WHERE rn = 1 AND action <> 'delete')"
)
SNAPSHOT_DOCS = (
    SNAPSHOT + ", docs AS (SELECT doc_name, content AS text FROM snap "
    "WHERE suffix(doc_name, '.txt') AND NOT starts_with(doc_name, '_') AND NOT starts_with(doc_name, '.'))"
)
CORPUS_SNAPSHOT_FROM_CHANGES = f"WITH {SNAPSHOT} SELECT doc_name, content, version_at, change_id FROM snap"
INDEX_UPSERT_FROM_CHANGES = f"WITH {SNAPSHOT_DOCS}, {TOKS}, {POSTINGS} SELECT term, doc_name, positions, tf FROM postings"
SEARCH_UPDATED_CORPUS = (
    f"WITH {SNAPSHOT_DOCS}, {TOKS}, {POSTINGS}, {STATS}, {WEIGHTS}, {clauses('query_set')}, {matches()}, "
    f"{query_vectors()}, {ranked()} SELECT query_id, doc_name, score, rank FROM rk"
)
TERM_STATS_AFTER_CHANGES = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, b AS (SELECT term, df, idf FROM stats) "
    f"SELECT term, coalesce(b.df, 0)::BIGINT AS df_before, coalesce(a.df, 0)::BIGINT AS df_after, "
    f"b.idf AS idf_before, a.idf AS idf_after FROM b FULL JOIN ("
    f"WITH {SNAPSHOT_DOCS}, {TOKS}, {POSTINGS}, {STATS} SELECT term, df, idf FROM stats) a USING (term)"
)
DUPLICATE_DOCUMENTS = (
    f"WITH {DOCS}, tl AS (SELECT doc_name, regexp_extract_all({_lower('text')}, '{TOKEN}') AS t FROM docs), "
    "g AS (SELECT doc_name, t, count(*) OVER (PARTITION BY t) AS group_size, "
    f"first_value(doc_name) OVER (PARTITION BY t ORDER BY {_natural_key('doc_name')}, doc_name) AS representative "
    "FROM tl WHERE len(t) > 0) SELECT doc_name, representative, group_size::BIGINT AS group_size FROM g "
    "WHERE group_size > 1"
)
APPROX_DOCUMENT_FREQUENCY = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS} SELECT term, df AS df_estimate, idf AS idf_estimate FROM stats"
)
APPROX_TOP_TERMS = (
    f"WITH {DOCS}, {TOKS}, c AS (SELECT term, count(*) AS cf FROM toks GROUP BY term), "
    "r AS (SELECT *, row_number() OVER (ORDER BY cf DESC, term) AS rank FROM c) "
    "SELECT rank::INTEGER AS rank, term, cf::BIGINT AS cf_estimate FROM r WHERE rank <= 100"
)
STREAMING_QUERY_VOLUME = (
    "WITH s AS (SELECT DISTINCT * FROM search_log) SELECT date_trunc('hour', issued_at) AS window_start, client, "
    "count(*) AS searches, count(DISTINCT user_id) AS users, "
    f"count(*) FILTER (WHERE query IS NULL OR {_strip('query')} = '') AS empty FROM s GROUP BY ALL"
)
DAILY_TOP_QUERIES = (
    "WITH s AS (SELECT DISTINCT query_id, query, issued_at FROM search_log WHERE query IS NOT NULL), "
    "c AS (SELECT CAST(issued_at AS DATE) AS day, query, count(*) AS searches FROM s GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY searches DESC, query) AS rank FROM c) "
    "SELECT day, rank::INTEGER AS rank, query, searches FROM r WHERE rank <= 10"
)

ZERO_RESULT_QUERIES = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, {SEARCHES}, "
    "c AS (SELECT query, count(*) AS searches FROM searches WHERE query IS NOT NULL GROUP BY query), "
    f"{clauses('c', 'query')}, {matches('query')}, "
    "f AS (SELECT query, max(CASE WHEN NOT negated THEN 1 ELSE 0 END) AS any_inc, "
    "max(CASE WHEN NOT negated AND len(terms) = 0 THEN 1 ELSE 0 END) AS inc_empty FROM clauses GROUP BY query), "
    "unk AS (SELECT DISTINCT query, 1 AS u FROM (SELECT query, unnest(terms) AS term FROM clauses WHERE NOT negated) x "
    "WHERE term NOT IN (SELECT term FROM stats)), "
    "na AS (SELECT query, count(*) AS n_and FROM band GROUP BY query), "
    "nf AS (SELECT query, count(*) AS n_final FROM bnot GROUP BY query) "
    "SELECT query, searches, CASE WHEN coalesce(any_inc, 0) = 0 THEN 'no_included' WHEN inc_empty = 1 "
    "THEN 'empty_clause' WHEN u = 1 THEN 'unknown_term' WHEN n_and IS NULL THEN 'no_match' ELSE 'all_excluded' END "
    "AS reason FROM c LEFT JOIN f USING (query) LEFT JOIN unk USING (query) LEFT JOIN na USING (query) "
    "LEFT JOIN nf USING (query) WHERE n_final IS NULL"
)
QUERY_TERM_COVERAGE = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, {SEARCHES}, {clauses('searches')}, "
    "t AS (SELECT DISTINCT query_id, unnest(terms) AS term FROM clauses) "
    "SELECT term, count(*)::BIGINT AS searches, coalesce(any_value(s.df), 0)::BIGINT AS df, "
    "coalesce(any_value(s.df), 0) > 0 AS known FROM t LEFT JOIN stats s USING (term) GROUP BY term"
)
SEARCH_LOG_AUDIT = (
    f"WITH {SEARCHES}, {clauses('searches')}, "
    "f AS (SELECT query_id, count(*) AS clauses, max(CASE WHEN NOT negated AND len(terms) > 0 THEN 1 ELSE 0 END) "
    "AS inc_terms, max(CASE WHEN len(terms) = 0 THEN 1 ELSE 0 END) AS any_empty FROM clauses GROUP BY query_id), "
    "a AS (SELECT s.*, floor((epoch_us(arrived_at) - epoch_us(issued_at)) / 1000000)::BIGINT AS lag_seconds "
    "FROM searches s) SELECT query_id, query, issued_at, copies::INTEGER AS copies, lag_seconds, "
    "lag_seconds > 3600 AS late, coalesce(clauses, 0)::INTEGER AS clauses, query IS NULL AS null_query, "
    "coalesce(inc_terms, 0) = 0 AS no_included, coalesce(any_empty, 0) = 1 AS empty_clause "
    "FROM a LEFT JOIN f USING (query_id)"
)
CHANGE_FEED_AUDIT = (
    "WITH d AS (SELECT change_id, any_value(doc_name) AS doc_name, any_value(action) AS action, "
    "any_value(changed_at) AS changed_at, any_value(arrived_at) AS arrived_at, count(*) AS copies "
    "FROM file_changes GROUP BY change_id), "
    "cl AS (SELECT doc_name, changed_at, count(*) AS same FROM d GROUP BY ALL), "
    "fp AS (SELECT doc_name, min(changed_at) AS first_put FROM d WHERE action = 'put' GROUP BY doc_name) "
    "SELECT d.change_id, d.doc_name, copies::INTEGER AS copies, "
    "floor((epoch_us(arrived_at) - epoch_us(d.changed_at)) / 1000000)::BIGINT AS lag_seconds, "
    "floor((epoch_us(arrived_at) - epoch_us(d.changed_at)) / 1000000) > 3600 AS late, same > 1 AS clash, "
    "(action = 'delete' AND d.doc_name NOT IN (SELECT doc_name FROM text_files) "
    "AND (first_put IS NULL OR first_put > d.changed_at)) AS unknown_delete, "
    "NOT (suffix(d.doc_name, '.txt') AND NOT starts_with(d.doc_name, '_') AND NOT starts_with(d.doc_name, '.')) "
    "AS not_document FROM d JOIN cl USING (doc_name, changed_at) LEFT JOIN fp USING (doc_name)"
)
DOCUMENT_VERSIONS = (
    "WITH c AS (SELECT DISTINCT * FROM file_changes), "
    "v AS (SELECT doc_name, content, modified_at AS version_at, 0 AS kind, NULL::BIGINT AS change_id, "
    "'snapshot' AS action FROM text_files UNION ALL SELECT doc_name, content, changed_at, 1, change_id, action FROM c), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY version_at, kind, change_id) AS version, "
    "count(*) OVER (PARTITION BY doc_name) AS versions FROM v) "
    "SELECT doc_name, version::INTEGER AS version, action, change_id, version_at, "
    f"CASE WHEN action = 'delete' THEN NULL ELSE len(regexp_extract_all({_lower('content')}, '{TOKEN}')) END::BIGINT "
    "AS tokens, version = versions AS current FROM r"
)
EXPLAIN_SCORES = (
    f"WITH {INDEX}, {clauses('query_set')}, {matches()}, {query_vectors()}, "
    "p AS (SELECT m.query_id, q.term, m.doc_name, q.tf AS q_tf, q.log_tf AS q_log_tf, q.idf AS q_idf, "
    "q.tf_idf AS q_tf_idf, q.normalized AS q_normalized, coalesce(nw.normalized, 0) AS d_normalized, "
    "q.normalized * coalesce(nw.normalized, 0) AS product FROM bnot m JOIN qvec q USING (query_id) "
    "LEFT JOIN nw ON nw.term = q.term AND nw.doc_name = m.doc_name) "
    "SELECT * FROM p UNION ALL SELECT query_id, NULL, doc_name, NULL, NULL, NULL, NULL, NULL, NULL, sum(product) "
    "FROM p GROUP BY query_id, doc_name"
)
LOADED = (
    f"lv AS (SELECT {_strip('value')} AS v FROM index_lines), "
    "lk AS (SELECT v[2:length(v) - 1] AS inside FROM lv WHERE starts_with(v, '<') AND suffix(v, '>') "
    "AND length(v) >= 2), "
    "lt AS (SELECT inside[1:strpos(inside, ' : ') - 1] AS term, inside[strpos(inside, ' : ') + 3:] AS body "
    "FROM lk WHERE contains(inside, ' : ')), "
    "le AS (SELECT term, string_split(unnest(string_split(body, ' ; ')), ': ') AS e FROM lt), "
    "lp AS (SELECT term, e[1] AS doc_name, unnest(string_split(e[2], ', '))::INTEGER AS pos FROM le WHERE len(e) = 2), "
    "postings AS (SELECT term, doc_name, list_sort(list(DISTINCT pos)) AS positions, "
    "count(DISTINCT pos)::INTEGER AS tf FROM lp GROUP BY term, doc_name)"
)
LOAD_INDEX_TEXT = f"WITH {LOADED} SELECT term, doc_name, positions, tf FROM postings"
LOADED_INDEX_WEIGHTS = f"WITH {LOADED}, {STATS}, {WEIGHTS} SELECT term, doc_name, tf, log_tf, idf, tf_idf, normalized FROM nw"
SEARCH_LOADED_INDEX = (
    f"WITH {LOADED}, {STATS}, {WEIGHTS}, toks AS (SELECT term, doc_name, unnest(positions) AS pos FROM postings), "
    f"{clauses('query_set')}, {matches()}, {query_vectors()}, {ranked()} SELECT query_id, doc_name, score, rank FROM rk"
)

INDEX_FROM_DOCUMENTS_TABLE = (
    "WITH docs AS (SELECT doc_id AS doc_name, text FROM documents WHERE text IS NOT NULL), "
    f"{TOKS}, {POSTINGS} SELECT term, doc_name AS doc_id, positions, tf FROM postings"
)


def _lines(postings_ctes: str) -> str:
    return (
        f"WITH {postings_ctes}, e AS (SELECT term, doc_name, doc_name || ': ' || array_to_string(positions, ', ') "
        "AS entry FROM postings WHERE NOT contains(doc_name, ': ') AND NOT contains(doc_name, ' ; ')) "
        "SELECT term, '<' || term || ' : ' || string_agg(entry, ' ; ' ORDER BY doc_name) || '>' AS line "
        "FROM e GROUP BY term"
    )


EXPORT_INDEX_TEXT = _lines(f"{DOCS}, {TOKS}, {POSTINGS}")
COMPACT_INDEX_TEXT = _lines(LOADED)
INDEX_TEXT_AUDIT = (
    f"WITH lv AS (SELECT line_id, shard, line_no, {_strip('value')} AS v FROM index_lines), "
    "s AS (SELECT *, CASE WHEN v = '' THEN 'empty' WHEN NOT (starts_with(v, '<') AND suffix(v, '>') "
    "AND length(v) >= 2) THEN 'no_brackets' WHEN NOT contains(v[2:length(v) - 1], ' : ') THEN 'no_separator' "
    "ELSE 'ok' END AS status FROM lv), "
    "ok AS (SELECT line_id, v[2:length(v) - 1] AS inside FROM s WHERE status = 'ok'), "
    "parts AS (SELECT line_id, inside[1:strpos(inside, ' : ') - 1] AS term, "
    "string_split(inside[strpos(inside, ' : ') + 3:], ' ; ') AS es FROM ok), "
    "m AS (SELECT line_id, term, len(es) AS entries, "
    "len(list_filter(es, lambda e: len(string_split(e, ': ')) <> 2)) AS bad, "
    "list_transform(list_filter(es, lambda e: len(string_split(e, ': ')) = 2), "
    "lambda e: list_transform(string_split(string_split(e, ': ')[2], ', '), lambda x: x::INTEGER)) AS kp FROM parts) "
    "SELECT s.line_id, shard, line_no, status, term, coalesce(entries, 0)::INTEGER AS entries, "
    "coalesce(bad, 0)::INTEGER AS bad_entries, "
    "coalesce(len(list_filter(kp, lambda p: p <> list_sort(list_distinct(p)))) > 0, false) AS unsorted, "
    "CASE WHEN status = 'ok' THEN count(*) OVER (PARTITION BY status, v) > 1 ELSE false END AS repeated "
    "FROM s LEFT JOIN m USING (line_id)"
)
SEARCH_ONE = (
    f"WITH {INDEX}, {SEARCHES}, tq AS (SELECT query FROM searches WHERE query IS NOT NULL GROUP BY query "
    "ORDER BY count(*) DESC, query LIMIT 1), src AS (SELECT 0::BIGINT AS query_id, query FROM tq), "
    f"{clauses('src')}, {matches()}, {query_vectors()}, {ranked()} SELECT doc_name, score, rank FROM rk"
)
_GRADED = (
    "cons AS (SELECT query_id, doc_name, avg(grade) AS grade FROM (SELECT query_id, doc_name, judge_id, "
    "arg_max(grade, (judged_at, judgment_id)) AS grade FROM (SELECT DISTINCT * FROM judgments WHERE grade IS NOT NULL) "
    "GROUP BY ALL) GROUP BY ALL), "
    "consq AS (SELECT * FROM cons WHERE query_id IN (SELECT query_id FROM query_set)), "
    "top10 AS (SELECT rk.query_id, rk.doc_name, rk.rank, c.grade FROM rk LEFT JOIN consq c USING (query_id, doc_name) "
    "WHERE rk.rank <= 10)"
)
_RANKED_QUERY_SET = f"{INDEX}, {clauses('query_set')}, {matches()}, {query_vectors()}, {ranked()}"
RANKING_EVALUATION = (
    f"WITH {_RANKED_QUERY_SET}, {_GRADED}, "
    "dcg AS (SELECT query_id, sum(coalesce(grade, 0) / log2(rank + 1)) AS dcg, count(*) FILTER (WHERE grade >= 2) "
    "AS rel FROM top10 GROUP BY query_id), "
    "ideal AS (SELECT query_id, sum(grade / log2(r + 1)) AS ideal FROM (SELECT query_id, grade, row_number() OVER "
    "(PARTITION BY query_id ORDER BY grade DESC, doc_name) AS r FROM consq) WHERE r <= 10 GROUP BY query_id), "
    "jd AS (SELECT query_id, count(*) AS judged FROM consq GROUP BY query_id), "
    "mt AS (SELECT query_id, count(*) AS matches FROM rk GROUP BY query_id) "
    "SELECT query_id, coalesce(matches, 0)::BIGINT AS matches, judged::BIGINT AS judged, "
    "coalesce(rel, 0) / 10.0 AS precision_10, CASE WHEN ideal > 0 THEN coalesce(dcg, 0) / ideal ELSE 0 END AS ndcg_10 "
    "FROM jd LEFT JOIN mt USING (query_id) LEFT JOIN dcg USING (query_id) LEFT JOIN ideal USING (query_id)"
)
JUDGED_POOL_COVERAGE = (
    f"WITH {_RANKED_QUERY_SET}, {_GRADED} SELECT query_id, count(*)::INTEGER AS top, "
    "count(grade)::INTEGER AS judged_top, coalesce(list(doc_name ORDER BY rank) FILTER (WHERE grade IS NULL), []) "
    "AS unjudged_names FROM top10 GROUP BY query_id"
)
STREAMING_ZERO_RESULT_QUERIES = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, {SEARCHES}, "
    "c AS (SELECT query, count(*) AS searches FROM searches WHERE query IS NOT NULL GROUP BY query), "
    f"{clauses('c', 'query')}, {matches('query')}, "
    "f AS (SELECT query, max(CASE WHEN NOT negated THEN 1 ELSE 0 END) AS any_inc, "
    "max(CASE WHEN NOT negated AND len(terms) = 0 THEN 1 ELSE 0 END) AS inc_empty FROM clauses GROUP BY query), "
    "unk AS (SELECT DISTINCT query, 1 AS u FROM (SELECT query, unnest(terms) AS term FROM clauses WHERE NOT negated) x "
    "WHERE term NOT IN (SELECT term FROM stats)), "
    "na AS (SELECT query, count(*) AS n_and FROM band GROUP BY query), "
    "nf AS (SELECT query, count(*) AS n_final FROM bnot GROUP BY query), "
    "r AS (SELECT query, CASE WHEN coalesce(any_inc, 0) = 0 THEN 'no_included' WHEN inc_empty = 1 "
    "THEN 'empty_clause' WHEN u = 1 THEN 'unknown_term' WHEN n_and IS NULL THEN 'no_match' ELSE 'all_excluded' END "
    "AS reason FROM c LEFT JOIN f USING (query) LEFT JOIN unk USING (query) LEFT JOIN na USING (query) "
    "LEFT JOIN nf USING (query) WHERE n_final IS NULL) "
    "SELECT CAST(s.issued_at AS DATE) AS day, reason, count(*) AS searches FROM searches s JOIN r USING (query) "
    "GROUP BY ALL"
)

SEARCH_DOCUMENTS_TABLE = (
    "WITH docs AS (SELECT doc_id AS doc_name, text FROM documents WHERE text IS NOT NULL), "
    f"{TOKS}, {POSTINGS}, {STATS}, {WEIGHTS}, {clauses('query_set')}, {matches()}, {query_vectors()}, "
    "sc AS (SELECT m.query_id, m.doc_name, sum(q.normalized * coalesce(nw.normalized, 0)) AS score "
    "FROM bnot m JOIN qvec q USING (query_id) LEFT JOIN nw ON nw.term = q.term AND nw.doc_name = m.doc_name "
    "GROUP BY ALL), "
    "rk AS (SELECT query_id, doc_name, score, (row_number() OVER (PARTITION BY query_id "
    "ORDER BY round(score, 9) DESC, doc_name))::INTEGER AS rank FROM sc) "
    "SELECT query_id, doc_name AS doc_id, score, rank FROM rk"
)
TERM_DOC_MATRIX = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {STATS}, d AS (SELECT DISTINCT doc_name FROM postings), "
    "cat AS (SELECT doc_name, 'd' || replace(doc_name, '.txt', '') AS label, "
    f"row_number() OVER (ORDER BY {_natural_key('doc_name')}, doc_name) AS sort_rank FROM d), "
    "ch AS (SELECT * FROM cat WHERE sort_rank <= 10), "
    "lab AS (SELECT coalesce(list(label ORDER BY sort_rank), []) AS labels FROM ch), "
    "cl AS (SELECT s.term, list(coalesce(p.tf, 0)::DOUBLE ORDER BY ch.sort_rank) AS cells FROM stats s "
    "CROSS JOIN ch LEFT JOIN postings p ON p.term = s.term AND p.doc_name = ch.doc_name GROUP BY s.term) "
    "SELECT cl.term, lab.labels, cl.cells FROM cl, lab"
)


RESULTS_PAGE = (
    f"WITH {INDEX}, strings AS (SELECT DISTINCT query FROM search_log WHERE query IS NOT NULL), "
    f"{clauses('strings', 'query')}, {matches('query')}, {query_vectors('query')}, {ranked('query')}, "
    "begun AS (SELECT DISTINCT h.query, h.doc_name, c.terms, h.start FROM hits h JOIN clauses c USING (query, clause_id) "
    "WHERE h.c = h.k AND NOT h.negated), "
    "rated AS (SELECT a.query, a.doc_name, a.start, count(DISTINCT b.terms) AS phrases FROM begun a "
    "JOIN begun b ON a.query = b.query AND a.doc_name = b.doc_name AND b.start BETWEEN a.start AND a.start + 19 GROUP BY ALL), "
    "picked AS (SELECT query, doc_name, arg_min(start, [-phrases, start]) AS start FROM rated GROUP BY ALL) "
    "SELECT query, rank, doc_name, score, start::INTEGER AS start_pos, "
    f"array_to_string(regexp_extract_all(text, '{TOKEN}')[start:start + 19], ' ') AS passage "
    "FROM rk JOIN picked USING (query, doc_name) JOIN docs USING (doc_name) WHERE rank <= 10"
)

STREAMING_SEARCH_ALERTS = (
    "WITH written AS (SELECT DISTINCT ON (change_id) * FROM file_changes WHERE action = 'put' AND suffix(doc_name, '.txt') "
    "AND NOT starts_with(doc_name, '_') AND NOT starts_with(doc_name, '.')), "
    f"tl AS (SELECT change_id AS doc_name, regexp_extract_all({_lower('content')}, '{TOKEN}') AS t FROM written), "
    "toks AS (SELECT doc_name, unnest(t) AS term, unnest(generate_series(1, len(t))) AS pos FROM tl), "
    f"{clauses('query_set')}, {matches()} "
    "SELECT w.change_id, b.query_id, w.doc_name, w.changed_at FROM bnot b JOIN written w ON w.change_id = b.doc_name"
)

SIMILAR_DOCUMENTS = (
    f"WITH {INDEX}, pairs AS (SELECT a.doc_name, b.doc_name AS other, sum(a.normalized * b.normalized) AS similarity "
    "FROM nw a JOIN nw b USING (term) WHERE a.doc_name != b.doc_name GROUP BY ALL HAVING similarity > 0), "
    "placed AS (SELECT *, (row_number() OVER (PARTITION BY doc_name "
    f"ORDER BY round(similarity, 9) DESC, {_natural_key('other')}, other))::INTEGER AS rank FROM pairs) "
    "SELECT doc_name, rank, other, similarity FROM placed WHERE rank <= 10"
)

COLLOCATIONS = (
    f"WITH {DOCS}, {TOKS}, pairs AS (SELECT a.term AS first, b.term AS second, count(*) AS o FROM toks a "
    "JOIN toks b ON a.doc_name = b.doc_name AND b.pos = a.pos + 1 GROUP BY ALL), "
    "counted AS (SELECT *, sum(o) OVER (PARTITION BY first) AS f, sum(o) OVER (PARTITION BY second) AS s, sum(o) OVER () AS n FROM pairs), "
    "cells AS (SELECT first, second, o, f, s, n, unnest([[o, f, s], [f - o, f, n - s], [s - o, n - f, s], [n - f - s + o, n - f, n - s]]) AS c "
    "FROM counted WHERE o >= 2 AND o * n > f * s), "
    "rated AS (SELECT first, second, o::BIGINT AS together, f::BIGINT AS first_count, s::BIGINT AS second_count, "
    "2 * sum(CASE WHEN c[1] > 0 THEN c[1] * ln(c[1]::DOUBLE * n / (c[2]::DOUBLE * c[3])) ELSE 0 END) AS llr FROM cells GROUP BY ALL) "
    "SELECT * FROM rated WHERE llr >= 10.83"
)

WILDCARD_SEARCH = (
    f"WITH {DOCS}, {TOKS}, {POSTINGS}, {clauses('query_set')}, "
    "words AS (SELECT DISTINCT unnest(terms) AS t FROM clauses WHERE NOT negated), "
    "patterns AS (SELECT DISTINCT unnest([t || '*', '*' || t, '*' || t || '*']) AS pattern FROM words), "
    "likes AS (SELECT pattern, replace(regexp_replace(pattern, '([!%_])', '!\\1', 'g'), '*', '%') AS l FROM patterns), "
    "hits AS (SELECT pattern, term FROM likes JOIN (SELECT DISTINCT term FROM postings) ON term LIKE l ESCAPE '!') "
    "SELECT pattern, doc_name, count(*) AS terms, sum(tf)::BIGINT AS occurrences FROM hits JOIN postings USING (term) GROUP BY ALL"
)


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "read_corpus": READ_CORPUS,
        "tokenize": TOKENIZE,
        "build_positional_index": BUILD_POSITIONAL_INDEX,
        "inverted_index": INVERTED_INDEX,
        "doc_catalog": DOC_CATALOG,
        "term_stats": TERM_STATS,
        "term_weights": TERM_WEIGHTS,
        "doc_norms": DOC_NORMS,
        "collection_stats": COLLECTION_STATS,
        "doc_stats": DOC_STATS,
        "top_terms_by_df": TOP_TERMS_BY_DF,
        "parse_queries": PARSE_QUERIES,
        "term_match": TERM_MATCH,
        "phrase_match": PHRASE_MATCH,
        "boolean_and": BOOLEAN_AND,
        "boolean_not": BOOLEAN_NOT,
        "query_vector": QUERY_VECTOR,
        "term_postings_lookup": TERM_POSTINGS_LOOKUP,
        "search_query_set": SEARCH_QUERY_SET,
        "search_log_batch": SEARCH_LOG_BATCH,
        "search_top_k": SEARCH_TOP_K,
        "top_queries": TOP_QUERIES,
        "consensus_judgments": CONSENSUS_JUDGMENTS,
        "corpus_snapshot_from_changes": CORPUS_SNAPSHOT_FROM_CHANGES,
        "corpus_validation": CORPUS_VALIDATION,
        "index_upsert_from_changes": INDEX_UPSERT_FROM_CHANGES,
        "streaming_index_updates": INDEX_UPSERT_FROM_CHANGES,
        "search_updated_corpus": SEARCH_UPDATED_CORPUS,
        "term_stats_after_changes": TERM_STATS_AFTER_CHANGES,
        "duplicate_documents": DUPLICATE_DOCUMENTS,
        "approx_document_frequency": APPROX_DOCUMENT_FREQUENCY,
        "approx_top_terms": APPROX_TOP_TERMS,
        "streaming_search": SEARCH_LOG_BATCH,
        "streaming_query_volume": STREAMING_QUERY_VOLUME,
        "daily_top_queries": DAILY_TOP_QUERIES,
        "zero_result_queries": ZERO_RESULT_QUERIES,
        "query_term_coverage": QUERY_TERM_COVERAGE,
        "search_log_audit": SEARCH_LOG_AUDIT,
        "change_feed_audit": CHANGE_FEED_AUDIT,
        "document_versions": DOCUMENT_VERSIONS,
        "explain_scores": EXPLAIN_SCORES,
        "load_index_text": LOAD_INDEX_TEXT,
        "loaded_index_weights": LOADED_INDEX_WEIGHTS,
        "search_loaded_index": SEARCH_LOADED_INDEX,
        "index_from_documents_table": INDEX_FROM_DOCUMENTS_TABLE,
        "export_index_text": EXPORT_INDEX_TEXT,
        "compact_index_text": COMPACT_INDEX_TEXT,
        "index_text_audit": INDEX_TEXT_AUDIT,
        "search_one": SEARCH_ONE,
        "ranking_evaluation": RANKING_EVALUATION,
        "judged_pool_coverage": JUDGED_POOL_COVERAGE,
        "streaming_zero_result_queries": STREAMING_ZERO_RESULT_QUERIES,
        "search_documents_table": SEARCH_DOCUMENTS_TABLE,
        "term_doc_matrix": TERM_DOC_MATRIX,
        "results_page": RESULTS_PAGE,
        "collocations": COLLOCATIONS,
        "wildcard_search": WILDCARD_SEARCH,
        "similar_documents": SIMILAR_DOCUMENTS,
        "streaming_search_alerts": STREAMING_SEARCH_ALERTS,
    }
