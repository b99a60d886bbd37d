"""Expected results, as DuckDB SQL, of the jobs whose result can be stated exactly.

Each constant computes, over the raw tables registered as views under their
names, what the job of the same name returns; tests compare the Spark jobs
with them. They are written for clarity, not speed: a plain window over the
whole table, a self-join per character.
"""

# Current corpus: per doc_id the newest version (updated_at, then
# ingested_at), deletes and null text dropped.
_CURRENT = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY updated_at DESC, ingested_at DESC) AS rn
    FROM corpus_docs) t
  WHERE rn = 1 AND op <> 'delete' AND text IS NOT NULL)"""

# The first floor(0.9 * n) documents by doc_id are train (binary floating point).
_SPLIT = """
sp AS (
  SELECT cur.*, CASE WHEN row_number() OVER (ORDER BY doc_id) <= floor(0.9::DOUBLE * count(*) OVER ())
                     THEN 'train' ELSE 'val' END AS split
  FROM cur)"""

# One row per code point of every non-empty text, with its 0-based position.
_CHARS = """
chars AS (
  SELECT doc_id, split, length(text) AS L, unnest(string_split(text, '')) AS ch,
         unnest(range(length(text))) AS pos
  FROM sp WHERE text <> '')"""

_VOCAB = """
vocab AS (
  SELECT ch, (row_number() OVER (ORDER BY ch) - 1)::INTEGER AS token_id FROM (SELECT DISTINCT ch FROM chars) c),
vsize AS (SELECT count(*)::DOUBLE AS V FROM vocab)"""

# Token ids per position and the next id; a position is inside a tiled
# window of 128 when pos < n_windows * 128.
_IDS = """
ids AS (
  SELECT c.doc_id, c.split, c.L, c.pos, v.token_id AS a,
         lead(v.token_id) OVER (PARTITION BY c.doc_id ORDER BY c.pos) AS b,
         CASE WHEN c.L > 128 THEN (c.L - 129) // 128 + 1 ELSE 0 END AS nwin
  FROM chars c JOIN vocab v USING (ch)),
tiled AS (SELECT * FROM ids WHERE pos < nwin * 128)"""

_MODEL = """
pairs AS (
  SELECT a AS context_id, b AS next_id, count(*) AS n FROM tiled WHERE split = 'train' GROUP BY ALL),
ctx AS (SELECT context_id, sum(n) AS n_context FROM pairs GROUP BY ALL),
scored AS (
  SELECT t.*, -ln((coalesce(p.n, 0) + 1) / (coalesce(c.n_context, 0) + (SELECT V FROM vsize))) AS nll
  FROM tiled t LEFT JOIN pairs p ON p.context_id = t.a AND p.next_id = t.b
  LEFT JOIN ctx c ON c.context_id = t.a)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_BASE = _with(_CURRENT, _SPLIT)
_CHAR_BASE = _with(_CURRENT, _SPLIT, _CHARS)
_VOCAB_BASE = _with(_CURRENT, _SPLIT, _CHARS, _VOCAB)
_MODEL_BASE = _with(_CURRENT, _SPLIT, _CHARS, _VOCAB, _IDS, _MODEL)


def _stored_vocab(path: str, name: str = "svocab") -> str:
    """Entries of a stored vocabulary file: every other code point, id = position."""
    return f"""
{name}_raw AS (
  SELECT string_split(decode(content), '') AS c FROM vocab_files WHERE path = '{path}'),
{name}_list AS (
  SELECT list_transform(range(len(c) // 2), lambda i: c[2 * i + 1]) AS e FROM {name}_raw),
{name} AS (
  SELECT unnest(e) AS ch, (unnest(range(len(e))))::INTEGER AS token_id FROM {name}_list)"""


SPLIT_CORPUS_SQL = _BASE + "\nSELECT doc_id, split FROM sp"

CURRENT_CORPUS_SQL = _with(_CURRENT) + """
SELECT doc_id, shard_path, position, lang, text, updated_at FROM cur"""

WRITTEN_CORPUS_SQL = _BASE + "\nSELECT split, doc_id, text FROM sp"

BUILD_VOCAB_SQL = _VOCAB_BASE + "\nSELECT ch, token_id FROM vocab"

WRITTEN_VOCAB_FILE_SQL = _VOCAB_BASE + """
SELECT count(*)::INTEGER AS n_chars, sum(strlen(ch) + 1)::BIGINT AS n_bytes,
       encode(string_agg(ch || chr(10), '' ORDER BY ch)) AS content
FROM vocab"""

DOCUMENT_CHARSETS_SQL = _with(_CURRENT) + """
SELECT doc_id, chars, len(chars)::INTEGER AS n_distinct FROM (
  SELECT doc_id, CASE WHEN text = '' THEN []::VARCHAR[]
                      ELSE list_sort(list_distinct(string_split(text, ''))) END AS chars
  FROM cur) t"""

SPLIT_CHARSETS_SQL = _CHAR_BASE + "\nSELECT DISTINCT split, ch FROM chars"

CORPUS_SIZES_SQL = _CHAR_BASE + """
SELECT s.split, s.n_docs, s.n_bytes, s.n_chars, coalesce(d.n_distinct, 0)::INTEGER AS n_distinct, s.n_empty
FROM (SELECT split, count(*) AS n_docs, sum(strlen(text))::BIGINT AS n_bytes,
             sum(length(text))::BIGINT AS n_chars, count(*) FILTER (WHERE text = '') AS n_empty
      FROM sp GROUP BY split) s
LEFT JOIN (SELECT split, count(DISTINCT ch) AS n_distinct FROM chars GROUP BY split) d USING (split)"""

CHAR_FREQUENCIES_SQL = _CHAR_BASE + """
SELECT split, ch, count(*) AS n, count(DISTINCT doc_id) AS n_docs,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM chars GROUP BY split, ch"""

VAL_ONLY_CHARS_SQL = _CHAR_BASE + """
SELECT ch, count(*) AS n, count(DISTINCT doc_id) AS n_docs FROM chars
WHERE split = 'val' AND ch NOT IN (SELECT ch FROM chars WHERE split = 'train')
GROUP BY ch"""

SHARD_DOC_COUNTS_SQL = _with(_CURRENT) + """
SELECT shard_path, count(*) AS n_docs, sum(length(text))::BIGINT AS n_chars,
       max(length(text))::BIGINT AS max_chars, count(*) FILTER (WHERE text = '') AS n_empty,
       count(*) / sum(count(*)) OVER () AS share
FROM cur GROUP BY shard_path"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) > 86400000000::BIGINT) AS n_late,
       max((epoch_us(ingested_at) - epoch_us(updated_at)) / 3600000000.0) AS max_lag_hours,
       count(*) FILTER (WHERE op = 'delete') AS n_deletes
FROM (SELECT DISTINCT * FROM corpus_docs) d GROUP BY ALL"""

NORMALIZED_NEWLINES_SQL = """
SELECT doc_id, updated_at, ingested_at, regexp_replace(text, '\\r\\n?', chr(10), 'g') AS text FROM corpus_docs"""

LONG_DOCUMENTS_SQL = _with(_CURRENT) + """
SELECT doc_id, length(text)::BIGINT AS n_chars FROM cur WHERE length(text) > 129"""

_ENCODED = """
enc AS (
  SELECT s.doc_id, s.split, coalesce(e.ids, []::INTEGER[]) AS ids FROM sp s
  LEFT JOIN (SELECT doc_id, list(token_id ORDER BY pos) AS ids FROM chars JOIN vocab USING (ch)
             GROUP BY doc_id) e USING (doc_id))"""

LAST_TOKENS_SQL = _VOCAB_BASE + "," + _ENCODED + """
SELECT doc_id, list_slice(ids, greatest(len(ids) - 127, 1), len(ids)) AS ids FROM enc"""

DECODED_TEXTS_SQL = _with(_CURRENT) + "\nSELECT doc_id, text FROM cur"

ENCODED_WITH_STORED_VOCAB_SQL = _CHAR_BASE + "," + _stored_vocab("vocab/run_a.txt") + """
SELECT s.doc_id, coalesce(e.ids, []::INTEGER[]) AS ids FROM sp s
LEFT JOIN (SELECT doc_id, list(token_id ORDER BY pos) AS ids FROM chars JOIN svocab USING (ch)
           GROUP BY doc_id) e USING (doc_id)"""

ENCODING_ROUNDTRIP_SQL = _CHAR_BASE + "," + _stored_vocab("vocab/run_a.txt") + """
SELECT s.doc_id, length(s.text)::BIGINT AS n_chars, coalesce(u.n_unknown, 0)::BIGINT AS n_unknown,
       coalesce(u.n_unknown, 0) = 0 AS roundtrip_ok
FROM sp s LEFT JOIN (SELECT doc_id, count(*) AS n_unknown FROM chars
                     WHERE ch NOT IN (SELECT ch FROM svocab) GROUP BY doc_id) u USING (doc_id)"""

VOCAB_COVERAGE_BY_LANG_SQL = _CHAR_BASE + "," + _stored_vocab("vocab/run_b.txt") + """,
per AS (
  SELECT lower(trim(s.lang)) AS lang, length(s.text) AS nc, coalesce(u.nu, 0) AS nu
  FROM sp s LEFT JOIN (SELECT doc_id, count(*) AS nu FROM chars WHERE ch NOT IN (SELECT ch FROM svocab)
                       GROUP BY doc_id) u USING (doc_id))
SELECT lang, count(*) AS n_docs, sum(nc)::BIGINT AS n_chars, sum(nu)::BIGINT AS n_unknown,
       count(*) FILTER (WHERE nu = 0) AS docs_clean,
       CASE WHEN sum(nc) > 0 THEN 1 - sum(nu) / sum(nc) END AS coverage
FROM per GROUP BY lang"""

CORPUS_OFFSETS_SQL = _BASE + """
SELECT split, doc_id,
       coalesce(sum(strlen(text)) OVER (PARTITION BY split ORDER BY doc_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS byte_offset,
       strlen(text)::BIGINT AS n_bytes
FROM sp"""

_WINDOWS = """
wins AS (
  SELECT e.split, e.doc_id, s::INTEGER AS start, list_slice(e.ids, s + 1, s + 128) AS x,
         list_slice(e.ids, s + 2, s + 129) AS y
  FROM enc e, unnest(range(0, greatest(len(e.ids) - 128, 0), 128)) AS r(s))"""

NEXT_TOKEN_WINDOWS_SQL = _VOCAB_BASE + "," + _ENCODED + "," + _WINDOWS + """
SELECT split, doc_id, start, x, y FROM wins"""

ASSEMBLED_BATCHES_SQL = _VOCAB_BASE + "," + _ENCODED + "," + _WINDOWS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY doc_id, start) - 1 AS r FROM wins)
SELECT split, (r // 32)::BIGINT AS batch_id, count(*)::INTEGER AS n_windows,
       list(x ORDER BY r) AS x, list(y ORDER BY r) AS y
FROM ranked GROUP BY split, r // 32"""

TILED_BATCHES_SQL = _VOCAB_BASE + "," + _ENCODED + "," + _WINDOWS + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY split ORDER BY doc_id, start) - 1 AS r FROM wins)
SELECT split, (r // 32)::BIGINT AS batch_id, list(x ORDER BY r) AS x, list(y ORDER BY r) AS y
FROM ranked GROUP BY split, r // 32"""

FIT_ORDER1_SQL = _MODEL_BASE + """
SELECT [context_id] AS context, next_id, n, n_context,
       (n + 1) / (n_context + (SELECT V FROM vsize)) AS p
FROM pairs JOIN ctx USING (context_id)"""

COUNT_MODEL_SQL = _MODEL_BASE + """
SELECT context_id, next_id, n, n_context, (n + 1) / (n_context + (SELECT V FROM vsize)) AS p
FROM pairs JOIN ctx USING (context_id)"""

SCORED_WINDOWS_SQL = _MODEL_BASE + """
SELECT split, doc_id, ((pos // 128) * 128)::INTEGER AS start, list(nll ORDER BY pos) AS token_nll,
       sum(nll) AS nll_sum, count(*)::INTEGER AS n_tokens
FROM scored GROUP BY split, doc_id, pos // 128"""

CROSS_ENTROPY_BY_SPLIT_SQL = _MODEL_BASE + """
SELECT split AS group_key, count(*) AS n_tokens, sum(nll) / count(*) AS loss FROM scored GROUP BY split"""

_DOC_SCORES = """
docpos AS (
  SELECT i.*, -ln((coalesce(p.n, 0) + 1) / (coalesce(c.n_context, 0) + (SELECT V FROM vsize))) AS nll
  FROM ids i LEFT JOIN pairs p ON p.context_id = i.a AND p.next_id = i.b
  LEFT JOIN ctx c ON c.context_id = i.a WHERE i.b IS NOT NULL),
docs AS (SELECT doc_id, split, count(*) AS n_tokens, avg(nll) AS loss FROM docpos GROUP BY doc_id, split)"""

DOCUMENT_PERPLEXITY_SQL = _MODEL_BASE + "," + _DOC_SCORES + """
SELECT doc_id, split, n_tokens, loss, exp(loss) AS perplexity FROM docs"""

TOP_PERPLEXITY_SQL = _MODEL_BASE + "," + _DOC_SCORES + """
SELECT split, rank, doc_id, loss FROM (
  SELECT split, (row_number() OVER (PARTITION BY split ORDER BY loss DESC, doc_id))::INTEGER AS rank, doc_id, loss
  FROM docs WHERE n_tokens >= 128) t
WHERE rank <= 20"""

ALPHA_GRID_SQL = _MODEL_BASE + """,
valpairs AS (SELECT a AS context_id, b AS next_id, count(*) AS m FROM tiled WHERE split = 'val' GROUP BY ALL),
losses AS (
  SELECT alpha, sum(-m * ln((coalesce(p.n, 0) + alpha) / (coalesce(c.n_context, 0) + alpha * (SELECT V FROM vsize))))
                / sum(m) AS val_loss
  FROM valpairs v LEFT JOIN pairs p USING (context_id, next_id) LEFT JOIN ctx c USING (context_id),
       (VALUES (0.01::DOUBLE), (0.1), (0.5), (1.0), (2.0)) g(alpha)
  GROUP BY alpha)
SELECT alpha, val_loss, row_number() OVER (ORDER BY val_loss, alpha) = 1 AS best FROM losses"""

SAVED_MODEL_CHECK_SQL = _MODEL_BASE + """
SELECT (SELECT V FROM vsize)::INTEGER AS vocab_size, (SELECT count(*) FROM pairs) AS n_pairs,
       avg(nll) AS val_loss_saved, avg(nll) AS val_loss_loaded
FROM scored WHERE split = 'val'"""

_REQUESTS = """
req AS (
  SELECT request_id, min(requested_at) AS first_requested_at, count(*)::INTEGER AS n_rows,
         max(prompt) AS prompt, max(max_new_tokens) AS max_new_tokens
  FROM prompt_requests GROUP BY request_id)"""

PROMPT_VALIDATION_SQL = _with(_REQUESTS) + "," + _stored_vocab("vocab/run_a.txt") + """,
unk AS (
  SELECT request_id, count(*) AS nu FROM (
    SELECT request_id, unnest(string_split(prompt, '')) AS ch FROM req WHERE prompt <> '') t
  WHERE ch NOT IN (SELECT ch FROM svocab) GROUP BY request_id),
checked AS (
  SELECT r.*, CASE WHEN prompt IS NULL THEN 'null_prompt' WHEN prompt = '' THEN 'empty_prompt'
                   WHEN max_new_tokens < 0 THEN 'bad_max_new_tokens'
                   WHEN coalesce(u.nu, 0) > 0 THEN 'unknown_char' END AS reason
  FROM req r LEFT JOIN unk u USING (request_id))
SELECT request_id, first_requested_at, n_rows, reason IS NULL AS accepted, reason,
       coalesce(max_new_tokens, 100)::INTEGER AS n_new
FROM checked"""

UNKNOWN_PROMPT_CHARS_SQL = _with(_REQUESTS) + "," + _stored_vocab("vocab/run_b.txt") + """
SELECT ch, count(*) AS n_occurrences, count(DISTINCT request_id) AS n_requests FROM (
  SELECT request_id, unnest(string_split(prompt, '')) AS ch FROM req WHERE prompt <> '') t
WHERE ch NOT IN (SELECT ch FROM svocab) GROUP BY ch"""

NEXT_CHAR_PROBS_SQL = _MODEL_BASE + "," + _REQUESTS + """,
ok AS (
  SELECT request_id, substring(prompt, length(prompt), 1) AS last FROM req
  WHERE prompt <> '' AND NOT EXISTS (
    SELECT 1 FROM (SELECT unnest(string_split(prompt, '')) AS ch) t WHERE ch NOT IN (SELECT ch FROM vocab)))
SELECT o.request_id,
       list((coalesce(p.n, 0) + 1) / (coalesce(c.n_context, 0) + (SELECT V FROM vsize)) ORDER BY nv.token_id) AS probs
FROM ok o JOIN vocab lv ON lv.ch = o.last CROSS JOIN vocab nv
LEFT JOIN pairs p ON p.context_id = lv.token_id AND p.next_id = nv.token_id
LEFT JOIN ctx c ON c.context_id = lv.token_id
GROUP BY o.request_id"""

_LATEST_FILES = """
files AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modification_time DESC) AS rn FROM shard_files) t
  WHERE rn = 1)"""

LISTED_SHARDS_SQL = _with(_LATEST_FILES) + """
SELECT path, length, modification_time FROM files WHERE regexp_full_match(path, 'landing/[^/]*\\.xz')"""

TEXT_FILES_SQL = _with(_LATEST_FILES) + """
SELECT path, regexp_replace(decode(content), '\\r\\n?', chr(10), 'g') AS text FROM files
WHERE regexp_full_match(path, 'landing/[^/]*\\.txt')"""

VOCAB_FILE_ENTRIES_SQL = """
WITH parsed AS (
  SELECT path, string_split(decode(content), '') AS c, octet_length(content) = 0 AS empty FROM vocab_files),
shaped AS (
  SELECT path, c, empty, len(c) // 2 AS m,
         list_transform(range(len(c) // 2), lambda i: c[2 * i + 1]) AS e FROM parsed),
valid AS (
  SELECT path, e FROM shaped
  WHERE NOT empty AND len(c) % 2 = 0
    AND list_bool_and(list_transform(range(m), lambda i: c[2 * i + 2] = chr(10)))
    AND (m < 2 OR list_bool_and(list_transform(range(1, m), lambda i: e[i] < e[i + 1]))))
SELECT path, unnest(e) AS ch, (unnest(range(len(e))))::INTEGER AS token_id FROM valid"""

_REQUIRED_TENSORS = """
req AS (
  SELECT run_id, 'token_embedding_table.weight' AS name, [vocab_size, n_embd] AS shape FROM run_configs
  UNION ALL SELECT run_id, 'position_embedding_table.weight', [block_size, n_embd] FROM run_configs
  UNION ALL SELECT run_id, 'ln_f.weight', [n_embd] FROM run_configs
  UNION ALL SELECT run_id, 'ln_f.bias', [n_embd] FROM run_configs
  UNION ALL SELECT run_id, 'lm_head.weight', [vocab_size, n_embd] FROM run_configs
  UNION ALL SELECT run_id, 'lm_head.bias', [vocab_size] FROM run_configs
  UNION ALL SELECT run_id, 'blocks.' || l || '.sa.heads.' || h || '.' || part || '.weight',
                   [n_embd // n_head, n_embd]
            FROM run_configs, range(n_layer) a(l), range(n_head) b(h), (VALUES ('key'), ('query'), ('value')) p(part)
  UNION ALL SELECT run_id, 'blocks.' || l || '.' || part, shape
            FROM (SELECT run_id, l, n_embd, n_head FROM run_configs, range(n_layer) a(l)) r,
                 LATERAL (VALUES ('sa.proj.weight', [r.n_embd, (r.n_embd // r.n_head) * r.n_head]),
                                 ('sa.proj.bias', [r.n_embd]),
                                 ('ffwd.net.0.weight', [4 * r.n_embd, r.n_embd]), ('ffwd.net.0.bias', [4 * r.n_embd]),
                                 ('ffwd.net.2.weight', [r.n_embd, 4 * r.n_embd]), ('ffwd.net.2.bias', [r.n_embd]),
                                 ('ln1.weight', [r.n_embd]), ('ln1.bias', [r.n_embd]),
                                 ('ln2.weight', [r.n_embd]), ('ln2.bias', [r.n_embd])) v(part, shape)),
kept AS (
  SELECT DISTINCT run_id, step, regexp_replace(name, '^_orig_mod\\.', '') AS name, shape
  FROM checkpoint_tensors WHERE NOT ends_with(name, '.tril'))"""

CHECKPOINT_STATUS_SQL = _with(_REQUIRED_TENSORS) + """,
steps AS (SELECT DISTINCT run_id, step FROM kept),
counts AS (SELECT run_id, step, count(DISTINCT name)::INTEGER AS n_tensors FROM kept GROUP BY ALL),
checks AS (
  SELECT s.run_id, s.step, count(*) FILTER (WHERE k.name IS NULL)::INTEGER AS n_missing,
         count(*) FILTER (WHERE k.name IS NOT NULL AND k.shape <> r.shape)::INTEGER AS n_bad_shape
  FROM steps s JOIN req r USING (run_id)
  LEFT JOIN kept k ON k.run_id = s.run_id AND k.step = s.step AND k.name = r.name
  GROUP BY ALL)
SELECT run_id, step, n_tensors, n_missing, n_bad_shape, n_missing = 0 AND n_bad_shape = 0 AS complete
FROM counts JOIN checks USING (run_id, step)"""

LOADED_CHECKPOINT_SQL = """
SELECT DISTINCT regexp_replace(name, '^_orig_mod\\.', '') AS name, shape, len("values")::INTEGER AS n_values,
       "values"
FROM checkpoint_tensors WHERE run_id = 'run_a' AND step = 999 AND NOT ends_with(name, '.tril')"""

# The entry job reads the `documents` table instead of the feed.
WINDOW_COUNTS_SQL = """
WITH sp AS (
  SELECT doc_id, text, CASE WHEN row_number() OVER (ORDER BY doc_id) <= floor(0.9::DOUBLE * count(*) OVER ())
                            THEN 'train' ELSE 'val' END AS split
  FROM documents WHERE text IS NOT NULL),""" + _CHARS + "," + _VOCAB + "," + _IDS + """,
per_doc AS (
  SELECT split, doc_id, sum(a) FILTER (WHERE pos < nwin * 128) AS sx,
         sum(a) FILTER (WHERE pos >= 1 AND pos <= nwin * 128) AS sy, max(nwin) AS nwin
  FROM ids GROUP BY split, doc_id)
SELECT split, count(*) AS n_docs, sum(nwin)::BIGINT AS n_windows, sum(sx)::BIGINT AS sum_x, sum(sy)::BIGINT AS sum_y
FROM per_doc WHERE nwin > 0 GROUP BY split"""
