"""DuckDB SQL stating the expected result of jobs, over the raw dump tables.

The statements read views named after the dump tables (label_dump, redirect_dump,
disambig_dump, textlink_dump) and re-derive each result with an independent
N-Triples grammar written for RE2, so a test that compares a job with its
statement checks the Spark loader as well as the job.
"""

from __future__ import annotations

from ..config import DEFAULT_CONFIG

_CFG = DEFAULT_CONFIG
ANCHOR = _CFG.anchor_predicate
LINK = _CFG.link_predicate
DISAMBIGUATES = _CFG.disambiguates_predicate

_IRI = r'<[^\x00-\x20<>"{}|^`\\]*>'
_PN = r"\pL\pN_\-\x{00B7}\x{0300}-\x{036F}\x{203F}\x{2040}"
_BNODE = r"_:[\pL\pN_](?:[" + _PN + r".]*[" + _PN + r"])?"
_UCHAR4 = r"\\u(?:[0-9A-Ca-cE-Fe-f][0-9A-Fa-f]{3}|[dD][0-7][0-9A-Fa-f]{2})"
_UCHAR8 = (r"\\U(?:0000[0-9A-Ca-cE-Fe-f][0-9A-Fa-f]{3}|0000[dD][0-7][0-9A-Fa-f]{2}"
           r"|000[1-9A-Fa-f][0-9A-Fa-f]{4}|0010[0-9A-Fa-f]{4})")
_LITERAL = (r'"(?:[^"\\\n\r]|\\[tbnrf"' + "''" + r'\\]|' + _UCHAR4 + "|" + _UCHAR8 + r')*"'
            r"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^" + _IRI + ")?")
_OBJECT_PART = r"(?s)^(" + _IRI + "|" + _BNODE + "|" + _LITERAL + r")[ \t]*\.(?:[ \t]*#.*)?$"
_SUBJECT = r"^(?:" + _IRI + "|" + _BNODE + r")$"
_PREDICATE = r"^" + _IRI + r"$"
_TOKENS = r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+"


def _parsed(table: str, where: str = "") -> str:
    """SELECT of every line of ``table`` with trimmed text, validity and terms."""
    return f"""
SELECT line_id, src_file, line_no, line, t AS trimmed,
       (obj <> '' AND regexp_matches(s_tok, '{_SUBJECT}')
        AND regexp_matches(p_tok, '{_PREDICATE}')) AS valid,
       CASE WHEN starts_with(s_tok, '<') THEN s_tok[2:-2] ELSE s_tok END AS s,
       p_tok[2:-2] AS p,
       CASE WHEN starts_with(obj, '<') THEN obj[2:-2]
            WHEN starts_with(obj, '_') THEN obj
            ELSE CASE WHEN contains(body, '\\') THEN array_to_string(list_transform(
                   regexp_extract_all(body, '{_TOKENS}'),
                   lambda x: CASE WHEN NOT starts_with(x, '\\') THEN x
                             WHEN x[2] IN ('u', 'U') THEN chr(('0x' || x[3:])::INTEGER)
                             WHEN x = '\\t' THEN chr(9) WHEN x = '\\b' THEN chr(8)
                             WHEN x = '\\n' THEN chr(10) WHEN x = '\\r' THEN chr(13)
                             WHEN x = '\\f' THEN chr(12) ELSE x[2] END), '')
                 ELSE body END END AS o,
       CASE WHEN starts_with(obj, '<') THEN 'iri' WHEN starts_with(obj, '_') THEN 'bnode'
            ELSE 'literal' END AS o_kind,
       CASE WHEN starts_with(obj, '"') AND starts_with(suffix, '@') THEN suffix[2:] END AS o_lang,
       CASE WHEN starts_with(obj, '"') AND starts_with(suffix, '^^') THEN suffix[4:-2] END AS o_datatype
FROM (
  SELECT *, CASE WHEN starts_with(obj, '"')
                 THEN obj[2:length(obj) - length(suffix) - 1] END AS body
  FROM (
    SELECT *, regexp_extract(obj, '"([^"]*)$', 1) AS suffix
    FROM (
      SELECT *, regexp_extract(rest, '{_OBJECT_PART}', 1) AS obj
      FROM (
        SELECT *, regexp_extract(t, '^([^ \\t]+)', 1) AS s_tok,
               regexp_extract(t, '^[^ \\t]+[ \\t]+([^ \\t]+)', 1) AS p_tok,
               regexp_extract(t, '(?s)^[^ \\t]+[ \\t]+[^ \\t]+[ \\t]+(.*)$', 1) AS rest
        FROM (
          SELECT line_id, src_file, line_no, line,
                 regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t
          FROM {table} {where}
        )
      )
    )
  )
)"""


def _triples(table: str, where: str = "") -> str:
    return f"(SELECT * FROM ({_parsed(table, where)}) WHERE valid)"


_MENTION_ROWS = f"""(
  SELECT s AS mention,
         CASE WHEN p = '{ANCHOR}' THEN o END AS anchor,
         CASE WHEN p = '{LINK}' THEN o END AS link
  FROM {_triples('textlink_dump')}
  WHERE (p = '{ANCHOR}' AND o_kind = 'literal') OR (p = '{LINK}' AND o_kind = 'iri')
)"""

_PAIRS = f"(SELECT mention, min(anchor) AS anchor, min(link) AS link FROM {_MENTION_ROWS} GROUP BY mention)"

_COUNTS = f"""(SELECT anchor, link, count(*)::BIGINT AS freq FROM {_PAIRS}
  WHERE anchor IS NOT NULL GROUP BY anchor, link)"""

_LABELS = f"(SELECT line_id, s AS resource, o AS label FROM {_triples('label_dump')} WHERE o_kind = 'literal')"
_REDIRECTS = f"(SELECT line_id, s AS source, o AS target FROM {_triples('redirect_dump')} WHERE o_kind = 'iri')"
_DISAMBIG = (f"(SELECT line_id, s AS page, o AS target FROM "
             f"{_triples('disambig_dump', f'WHERE contains(line, {chr(39)}{DISAMBIGUATES}{chr(39)})')}"
             f" WHERE o_kind = 'iri')")

LABEL_TRIPLES_SQL = f"""
SELECT line_id, s, p, o, o_kind, o_lang, o_datatype FROM {_triples('label_dump')}"""

LABEL_PAIRS_SQL = f"SELECT line_id, resource, label FROM {_LABELS}"

REDIRECT_EDGES_SQL = f"SELECT line_id, source, target FROM {_REDIRECTS}"

CLEAN_LABEL_LINES_SQL = f"""
SELECT line_id, trimmed AS line FROM ({_parsed('label_dump')}) WHERE trimmed <> ''"""

PREFILTERED_TEXTLINK_LINES_SQL = f"""
SELECT line_id, line FROM textlink_dump
WHERE contains(line, '{ANCHOR}') OR contains(line, '{LINK}')"""

QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dump, line_id, src_file, line_no, line,
       CASE WHEN trimmed = '' THEN 'blank' WHEN starts_with(trimmed, '#') THEN 'comment'
            ELSE 'malformed' END AS reason
FROM ({_parsed(t)}) WHERE NOT valid"""
    for t in ("label_dump", "redirect_dump", "disambig_dump", "textlink_dump"))

MENTION_PAIRS_SQL = f"SELECT mention, anchor, link FROM {_PAIRS}"

ANCHOR_TARGET_COUNTS_SQL = f"SELECT anchor, link, freq FROM {_COUNTS}"

TARGET_ANCHOR_COUNTS_SQL = f"""
SELECT p.link, r.anchor, count(*)::BIGINT AS freq
FROM {_MENTION_ROWS} r JOIN {_PAIRS} p ON r.mention = p.mention
WHERE r.anchor IS NOT NULL AND p.link IS NOT NULL
GROUP BY p.link, r.anchor"""

NUMBERED_SENSES_SQL = f"""
SELECT anchor, link, freq, row_number() OVER (PARTITION BY anchor ORDER BY link)::BIGINT AS sense_no
FROM {_COUNTS} WHERE link IS NOT NULL"""

RELIABLE_TARGETS_SQL = f"""
SELECT anchor, link, freq, total, n FROM (
  SELECT anchor, link, freq, sum(freq) OVER w::BIGINT AS total, count(*) OVER w::BIGINT AS n
  FROM {_COUNTS} WHERE link IS NOT NULL WINDOW w AS (PARTITION BY anchor))
WHERE total <= 0 OR freq >= total // n"""

_POLYSEM_NUMBERED = f"""(
  SELECT anchor AS word,
         CASE WHEN link IS NOT NULL THEN row_number() OVER (
              PARTITION BY anchor ORDER BY link NULLS LAST) END::BIGINT AS sense_no,
         link AS raw_target, CASE WHEN link IS NOT NULL THEN freq END AS freq
  FROM (SELECT *, count(link) OVER (PARTITION BY anchor) AS n FROM {_COUNTS})
  WHERE link IS NOT NULL OR n = 0)"""

TEXTLINK_POLYSEMY_SQL = f"""
SELECT s.word, s.sense_no, s.raw_target, coalesce(r.target, s.raw_target) AS target, s.freq
FROM {_POLYSEM_NUMBERED} s
LEFT JOIN (SELECT DISTINCT source, target FROM {_REDIRECTS}) r ON s.raw_target = r.source"""

ANCHOR_SENSE_COUNTS_SQL = f"""
SELECT word, sense_no, target, freq FROM ({TEXTLINK_POLYSEMY_SQL}) WHERE target IS NOT NULL"""

RESOLVED_LINK_TARGETS_SQL = f"""
SELECT l.raw_target, coalesce(r.target, l.raw_target) AS target
FROM (SELECT DISTINCT link AS raw_target FROM {_MENTION_ROWS} WHERE link IS NOT NULL) l
LEFT JOIN (SELECT DISTINCT source, target FROM {_REDIRECTS}) r ON l.raw_target = r.source"""

REDIRECT_SOURCE_LABELS_SQL = f"""
SELECT r.source, r.target, l.label AS source_label
FROM {_REDIRECTS} r JOIN {_LABELS} l ON r.source = l.resource"""

REDIRECT_BOTH_LABELS_SQL = f"""
SELECT r.source, r.target, l.label AS source_label, t.label AS target_label
FROM {_REDIRECTS} r JOIN {_LABELS} l ON r.source = l.resource
JOIN {_LABELS} t ON r.target = t.resource"""

DISAMBIG_PAGE_LABELS_SQL = f"""
SELECT d.page, d.target, l.label AS page_label
FROM {_DISAMBIG} d JOIN {_LABELS} l ON d.page = l.resource"""

DISAMBIG_TARGET_LABELS_SQL = f"""
SELECT d.page, d.target, l.label AS target_label
FROM {_DISAMBIG} d LEFT JOIN {_LABELS} l ON d.target = l.resource"""

REDIRECT_CHAINS_SQL = f"""
WITH d AS (SELECT DISTINCT source, target FROM {_REDIRECTS} WHERE source <> target)
SELECT DISTINCT a.source, a.target AS middle, b.target
FROM d a JOIN d b ON a.target = b.source"""

LABEL_CONFLICTS_SQL = f"""
SELECT resource, count(*)::BIGINT AS n, list_sort(list(label)) AS labels
FROM (SELECT DISTINCT resource, label FROM {_LABELS})
GROUP BY resource HAVING count(*) >= 2"""

TOP_SENSES_SQL = f"""
SELECT anchor, rank, link, freq FROM (
  SELECT anchor, link, freq,
         row_number() OVER (PARTITION BY anchor ORDER BY freq DESC, link)::BIGINT AS rank
  FROM {_COUNTS} WHERE link IS NOT NULL)
WHERE rank <= 3"""

UNRELIABLE_SHARE_SQL = f"""
SELECT anchor, count(*)::BIGINT AS senses_before,
       count(*) FILTER (WHERE total <= 0 OR freq >= total // n)::BIGINT AS senses_after,
       sum(freq)::BIGINT AS freq_before,
       coalesce(sum(freq) FILTER (WHERE total <= 0 OR freq >= total // n), 0)::BIGINT AS freq_after
FROM (SELECT anchor, link, freq, sum(freq) OVER w AS total, count(*) OVER w AS n
      FROM {_COUNTS} WHERE link IS NOT NULL WINDOW w AS (PARTITION BY anchor))
GROUP BY anchor"""


def _jtrim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _head(x: str) -> str:
    return _jtrim(f"regexp_replace({x}, '\\((.+?)\\)', '', 'g')")


def _qual(x: str) -> str:
    return f"nullif(regexp_extract({x}, '\\((.+?)\\)', 1), '')"


def _iri_label(x: str) -> str:
    seg = f"regexp_extract(regexp_extract({x}, '[^/]*$'), '^[^?#]*')"
    return (f"replace(coalesce(try(url_decode(replace({seg}, '+', '%20'))), {seg}), '_', ' ')")


LABEL_LEXICON_SQL = f"""
SELECT resource, label, {_head('label')} AS headword, {_qual('label')} AS qualifier FROM {_LABELS}"""

HEADWORDS_SQL = f"SELECT DISTINCT label, {_head('label')} AS headword FROM {_LABELS}"

QUALIFIERS_SQL = f"SELECT DISTINCT label, {_qual('label')} AS qualifier FROM {_LABELS}"

_REDIRECT_WORDS = f"""(
  SELECT DISTINCT target, word FROM (
    SELECT r.target, l.label AS word
    FROM {_REDIRECTS} r JOIN {_LABELS} l ON r.source = l.resource
    WHERE r.target IN (SELECT resource FROM {_LABELS})
    UNION ALL
    SELECT t.resource, min(t.label)
    FROM {_LABELS} t
    WHERE t.resource IN (SELECT r.target FROM {_REDIRECTS} r JOIN {_LABELS} l ON r.source = l.resource)
    GROUP BY t.resource))"""


def _with_synonyms(table: str) -> str:
    """Rows of ``table`` (target, word, ...) with the other words of the target, sorted."""
    return f"""(
  SELECT m.*, coalesce(s.synonyms, []::VARCHAR[]) AS synonyms
  FROM {table} m LEFT JOIN (
    SELECT a.target, a.word, list_sort(list(DISTINCT b.word)) AS synonyms
    FROM {table} a JOIN {table} b ON a.target = b.target AND a.word <> b.word
    GROUP BY a.target, a.word) s ON m.target = s.target AND m.word = s.word)"""


REDIRECT_SYNONYMS_SQL = f"""
SELECT target, word, {_head('word')} AS headword, {_qual('word')} AS qualifier, synonyms
FROM {_with_synonyms(_REDIRECT_WORDS)}"""

GROUP_REDIRECTS_SQL = f"""
SELECT target, min(target_label) AS target_label,
       len(list_distinct(list(source_label) || [min(target_label)]))::BIGINT AS n,
       list_sort(list_distinct(list(source_label) || [min(target_label)])) AS words
FROM ({REDIRECT_BOTH_LABELS_SQL}) GROUP BY target"""

_SYN_COUNTS = f"(SELECT link AS target, anchor AS word, freq FROM ({TARGET_ANCHOR_COUNTS_SQL}))"

TEXTLINK_SYNONYMS_SQL = f"SELECT target, word, freq, synonyms FROM {_with_synonyms(_SYN_COUNTS)}"

SYNONYM_PAIRS_SQL = f"""
SELECT a.target, a.word, b.word AS synonym
FROM {_SYN_COUNTS} a JOIN {_SYN_COUNTS} b ON a.target = b.target AND a.word <> b.word"""

DISAMBIG_POLYSEMY_SQL = f"""
SELECT page, page_headword, target, word, {_head('word')} AS word_headword, {_qual('word')} AS qualifier
FROM (
  SELECT DISTINCT d.page, p.page_headword, d.target, coalesce(l.label, {_iri_label('d.target')}) AS word
  FROM {_DISAMBIG} d
  JOIN (SELECT resource, {_head('min(label)')} AS page_headword FROM {_LABELS} GROUP BY resource) p
    ON d.page = p.resource
  LEFT JOIN {_LABELS} l ON d.target = l.resource)"""

CANDIDATE_LABELS_SQL = f"""
SELECT DISTINCT t.target, coalesce(l.label, {_iri_label('t.target')}) AS label, l.label IS NULL AS from_iri
FROM (SELECT DISTINCT target FROM {_DISAMBIG}) t LEFT JOIN {_LABELS} l ON t.target = l.resource"""

ANCHOR_COMMONNESS_SQL = f"""
SELECT anchor, link, freq, sum(freq) OVER (PARTITION BY anchor)::BIGINT AS total,
       freq / sum(freq) OVER (PARTITION BY anchor) AS commonness
FROM {_COUNTS} WHERE link IS NOT NULL"""

ANCHOR_AMBIGUITY_SQL = f"""
SELECT anchor, count(*)::BIGINT AS n_targets, sum(freq)::BIGINT AS total,
       -sum((freq / total) * ln(freq / total)) AS entropy,
       arg_min(link, (-freq, link)) AS top_link, max(freq) / max(total) AS top_share
FROM (SELECT *, sum(freq) OVER (PARTITION BY anchor) AS total FROM {_COUNTS} WHERE link IS NOT NULL)
GROUP BY anchor"""

RESOLVED_TARGET_TOTALS_SQL = f"""
SELECT word, target, count(*)::BIGINT AS n_senses, sum(freq)::BIGINT AS freq,
       list_sort(list_distinct(list(raw_target))) AS raw_targets
FROM (SELECT DISTINCT word, target, sense_no, raw_target, freq
      FROM ({TEXTLINK_POLYSEMY_SQL}) WHERE target IS NOT NULL)
GROUP BY word, target"""

POLYSEMY_HISTOGRAM_SQL = f"""
SELECT k, count(*)::BIGINT AS words FROM (
  SELECT word, count(DISTINCT sense_no)::BIGINT AS k FROM ({TEXTLINK_POLYSEMY_SQL}) GROUP BY word)
GROUP BY k"""

HEADWORD_INDEX_SQL = f"""
SELECT DISTINCT {_head('label')} AS headword, resource, 'label' AS source FROM {_LABELS}
UNION
SELECT {_head('word')}, target, 'redirect' FROM {_REDIRECT_WORDS}
UNION
SELECT page_headword, target, 'disambiguation' FROM ({DISAMBIG_POLYSEMY_SQL})"""

DANGLING_LINK_TARGETS_SQL = f"""
SELECT role, iri, count(*)::BIGINT AS uses FROM (
  SELECT 'link' AS role, link AS iri FROM {_MENTION_ROWS} WHERE link IS NOT NULL
  UNION ALL SELECT 'redirect_source', source FROM {_REDIRECTS}
  UNION ALL SELECT 'redirect_target', target FROM {_REDIRECTS})
WHERE iri NOT IN (SELECT resource FROM {_LABELS})
GROUP BY role, iri"""

DUMP_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dump, p, count(*)::BIGINT AS statements, count(DISTINCT s)::BIGINT AS subjects,
       count(*) FILTER (WHERE o_kind = 'iri')::BIGINT AS iri_objects,
       count(*) FILTER (WHERE o_kind = 'literal')::BIGINT AS literal_objects,
       count(*) FILTER (WHERE o_kind = 'bnode')::BIGINT AS bnode_objects,
       list_sort(coalesce(list(DISTINCT o_lang) FILTER (WHERE o_lang IS NOT NULL), [])) AS tags
FROM {_triples(t)} GROUP BY p"""
    for t in ("label_dump", "redirect_dump", "disambig_dump", "textlink_dump"))

DISAMBIG_GROUPS_SQL = f"""
SELECT page, min(page_label) AS page_label, count(DISTINCT cand)::BIGINT AS n,
       list_sort(list(DISTINCT cand)) AS candidates
FROM (SELECT p.page, p.page_label, p.target || chr(31) || coalesce(t.label, '') AS cand
      FROM ({DISAMBIG_PAGE_LABELS_SQL}) p LEFT JOIN {_LABELS} t ON p.target = t.resource)
GROUP BY page"""

LEXICON_STATS_SQL = f"""
SELECT 'labels_lex_entries' AS lexicon, count(DISTINCT headword)::BIGINT AS words,
       count(DISTINCT (label, resource))::BIGINT AS senses, 0::BIGINT AS synonym_edges
FROM ({LABEL_LEXICON_SQL})
UNION ALL
SELECT 'redirects_syn', count(DISTINCT word), count(*), coalesce(sum(len(synonyms)), 0)
FROM ({REDIRECT_SYNONYMS_SQL})
UNION ALL
SELECT 'disambig_polysem', count(DISTINCT page_headword), count(*), 0 FROM ({DISAMBIG_POLYSEMY_SQL})
UNION ALL
SELECT 'textlinks_polysem', count(DISTINCT word),
       count(DISTINCT (word, sense_no)) FILTER (WHERE sense_no IS NOT NULL), 0
FROM ({TEXTLINK_POLYSEMY_SQL})
UNION ALL
SELECT 'textlinks_syn', count(DISTINCT word), count(*), coalesce(sum(len(synonyms)), 0)
FROM ({TEXTLINK_SYNONYMS_SQL})"""

# Paths are followed up to the number of distinct resources, which bounds every
# shortest path; longer walks only go round cycles.
REDIRECT_CLOSURE_SQL = f"""
WITH RECURSIVE d AS (SELECT DISTINCT source AS src, target AS dst FROM {_REDIRECTS} WHERE source <> target),
bound AS (SELECT count(*) AS n FROM (SELECT src FROM d UNION SELECT dst FROM d)),
reach(source, node, hops) AS (
  SELECT src, dst, 1 FROM d
  UNION
  SELECT r.source, d.dst, r.hops + 1 FROM reach r JOIN d ON r.node = d.src
  WHERE r.hops < (SELECT n FROM bound)),
shortest AS (SELECT source, node, min(hops) AS hops FROM reach GROUP BY source, node),
terminal AS (SELECT source, node AS final_target, hops FROM shortest
             WHERE node NOT IN (SELECT src FROM d)),
cyclic AS (SELECT DISTINCT s.source FROM shortest s
           WHERE s.node IN (SELECT source FROM shortest WHERE source = node))
SELECT src.source, t.final_target, t.hops::BIGINT AS hops, src.source IN (SELECT source FROM cyclic) AS cyclic
FROM (SELECT DISTINCT src AS source FROM d) src LEFT JOIN terminal t ON src.source = t.source"""

SYNONYM_COMPONENTS_SQL = f"""
WITH RECURSIVE w AS (SELECT DISTINCT target, word FROM {_SYN_COUNTS}),
e AS (SELECT DISTINCT a.word AS a, b.word AS b FROM w a JOIN w b ON a.target = b.target),
reach(word, other) AS (
  SELECT a, b FROM e
  UNION
  SELECT r.word, e.b FROM reach r JOIN e ON r.other = e.a)
SELECT word, min(other) AS component, count(DISTINCT other)::BIGINT AS size
FROM reach GROUP BY word"""

# --- OntoLex triples -------------------------------------------------------------------------

_NS = _CFG.lex_ns
_ONTOLEX = "http://www.w3.org/ns/lemon/ontolex#"
_RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
_FRAC = "http://www.w3.org/nl/lemon/frac#"
_XSD_INT = "http://www.w3.org/2001/XMLSchema#int"
_TYPE, _VALUE = _RDF + "type", _RDF + "value"
_ENTRY, _SENSE_CLASS = _ONTOLEX + "LexicalEntry", _ONTOLEX + "LexicalSense"
_FORM, _REP, _SENSE, _REF = (_ONTOLEX + "canonicalForm", _ONTOLEX + "writtenRep", _ONTOLEX + "sense",
                             _ONTOLEX + "reference")
_TOPIC = "http://purl.org/dc/terms/subject"
_SYNONYM = "http://www.lexinfo.net/ontology/2.0/lexinfo#synonym"
_UNSAFE = r'[\x00-\x1F\x7F<>"{}|\\^`\[\]]'
_STRAY_PERCENT = r"%($|[^0-9A-Fa-f]|[0-9A-Fa-f]($|[^0-9A-Fa-f]))"


def _slug(x: str) -> str:
    """White space to `_`; then, if an unsafe character or a stray `%` remains,
    every unsafe character and every `%` percent-encoded."""
    sp = x
    for code in (32, 9, 10, 11, 12, 13):
        sp = f"replace({sp}, chr({code}), '_')"
    enc = (f"array_to_string(list_transform(string_split({sp}, ''), lambda c: CASE WHEN "
           f"regexp_matches(c, '^(?:{_UNSAFE}|%)$') THEN '%' || upper(hex(c)) ELSE c END), '')")
    return f"CASE WHEN regexp_matches({sp}, '{_UNSAFE}|{_STRAY_PERCENT}') THEN {enc} ELSE {sp} END"


def _le(x: str) -> str:
    return f"('{_NS}le_' || {_slug(x)})"


def _cf(x: str) -> str:
    return f"('{_NS}cf_' || {_slug(x)})"


def _ls(x: str, n: str = "1") -> str:
    return f"('{_NS}ls_' || {_slug(f'({x} || {chr(39)}_sense{chr(39)} || {n})')})"


def _iri(s: str, p: str, o: str) -> str:
    return f"struct_pack(s := {s}, p := '{p}', o := {o}, o_kind := 'iri', o_lang := NULL::VARCHAR, o_datatype := NULL::VARCHAR)"


def _text(s: str, p: str, o: str) -> str:
    return f"struct_pack(s := {s}, p := '{p}', o := {o}, o_kind := 'literal', o_lang := '{_CFG.lang}', o_datatype := NULL::VARCHAR)"


def _entry(word: str, written: str) -> list[str]:
    return [_iri(_le(word), _TYPE, f"'{_ENTRY}'"), _iri(_le(word), _FORM, _cf(word)),
            _text(_cf(word), _REP, written)]


def _sense(sense: str, target: str) -> list[str]:
    return [_iri(sense, _TYPE, f"'{_SENSE_CLASS}'"), _iri(sense, _REF, target)]


def _frequency(sense: str, node: str, freq: str) -> list[str]:
    node = f"CASE WHEN {freq} IS NOT NULL THEN {node} END"
    return [f"struct_pack(s := {sense}, p := '{_FRAC}frequency', o := {node}, o_kind := 'bnode', "
            f"o_lang := NULL::VARCHAR, o_datatype := NULL::VARCHAR)",
            _iri(node, _TYPE, f"'{_FRAC}CorpusFrequency'"), _iri(node, _FRAC + "corpus", f"'{_CFG.corpus}'"),
            f"struct_pack(s := {node}, p := '{_VALUE}', o := {freq}::VARCHAR, o_kind := 'literal', "
            f"o_lang := NULL::VARCHAR, o_datatype := '{_XSD_INT}')"]


def _node(lexicon: str, word: str, key: str) -> str:
    return f"('_:f' || md5(concat_ws(chr(31), '{lexicon}', '{_CFG.lang}', {word}, {key})))"


def _emit(rows: str, triples: list[str], group: str | None = None, where: str = "TRUE") -> str:
    """Distinct triples (within each group) generated from every row of ``rows``."""
    g = f"{group} AS group_key, " if group else ""
    gk = "group_key, " if group else ""
    return f"""
SELECT DISTINCT {gk}t.s, t.p, t.o, t.o_kind, t.o_lang, t.o_datatype FROM (
  SELECT {g}unnest([{', '.join(triples)}]) AS t FROM ({rows}) WHERE {where})
WHERE t.s IS NOT NULL AND t.o IS NOT NULL"""


MINT_IDENTIFIERS_SQL = f"""
SELECT word, {_le('word')} AS entry, {_cf('word')} AS form, {_ls('word')} AS sense
FROM (SELECT DISTINCT {_head('label')} AS word FROM {_LABELS})"""

EMIT_ENTRIES_SQL = _emit(LABEL_LEXICON_SQL, _entry("headword", "headword")
                         + [_iri(_le("headword"), _SENSE, _ls("label"))])

EMIT_SENSES_SQL = _emit(LABEL_LEXICON_SQL, _sense(_ls("label"), "resource")
                        + [_text(_ls("label"), _TOPIC, "qualifier")])

EMIT_LABEL_GRAPHS_SQL = _emit(
    f"SELECT line_id, resource, label, {_head('label')} AS headword, {_qual('label')} AS qualifier FROM {_LABELS}",
    _entry("headword", "headword") + [_iri(_le("headword"), _SENSE, _ls("label"))]
    + _sense(_ls("label"), "resource") + [_text(_ls("label"), _TOPIC, "qualifier")], group="line_id")

EMIT_FREQUENCIES_SQL = _emit(
    f"SELECT DISTINCT word, sense_no, raw_target, freq FROM ({TEXTLINK_POLYSEMY_SQL}) WHERE freq IS NOT NULL",
    _frequency(_ls("word", "sense_no"), _node("textlinks_polysem", "word", "raw_target"), "freq"))

EMIT_POLYSEMY_SQL = _emit(
    TEXTLINK_POLYSEMY_SQL,
    _entry("word", "word")
    + [_iri(_le("word"), _SENSE, _ls("word", "sense_no"))] + _sense(_ls("word", "sense_no"), "target")
    + _frequency(_ls("word", "sense_no"), _node("textlinks_polysem", "word", "raw_target"), "freq"),
    group="word")

EMIT_SYNSETS_SQL = f"""
{_emit(TEXTLINK_SYNONYMS_SQL, _entry("word", "word") + [_iri(_le("word"), _SENSE, _ls("word"))]
       + _sense(_ls("word"), "target") + _frequency(_ls("word"), _node("textlinks_syn", "word", "target"), "freq"),
       group="target")}
UNION
SELECT target, {_ls('word')}, '{_SYNONYM}', {_ls('v')}, 'iri', NULL, NULL
FROM (SELECT target, word, unnest(synonyms) AS v FROM ({TEXTLINK_SYNONYMS_SQL}))"""

EMIT_DISAMBIGUATIONS_SQL = _emit(
    DISAMBIG_POLYSEMY_SQL,
    _entry("page_headword", "page_headword") + [_iri(_le("page_headword"), _SENSE, _ls("word"))]
    + _entry("word_headword", "page_headword") + [_iri(_le("word_headword"), _SENSE, _ls("word"))]
    + _sense(_ls("word"), "target") + [_text(_ls("word"), _TOPIC, "qualifier")], group="page")

# --- groupings, splits and unions ----------------------------------------------------------

MENTION_ANCHORS_SQL = f"""
SELECT p.mention, p.link, r.anchor
FROM {_PAIRS} p JOIN {_MENTION_ROWS} r ON p.mention = r.mention WHERE r.anchor IS NOT NULL
UNION ALL
SELECT mention, link, NULL FROM {_PAIRS} WHERE anchor IS NULL"""

REDIRECT_GROUPS_OF_THREE_SQL = f"""
SELECT line_id, source, target, size FROM (
  SELECT line_id, source, target, count(*) OVER (PARTITION BY target)::BIGINT AS size FROM {_REDIRECTS})
WHERE size BETWEEN 3 AND 3"""

LABEL_REDIRECT_UNION_SQL = f"""
SELECT 'label_dump' AS dump, line_id, s, p, o, o_kind, o_lang, o_datatype FROM {_triples('label_dump')}
UNION ALL
SELECT 'redirect_dump', line_id, s, p, o, o_kind, o_lang, o_datatype FROM {_triples('redirect_dump')}"""

LINK_SPLIT_SQL = f"""
SELECT CASE WHEN p = '{LINK}' THEN 'match' ELSE 'rest' END AS side, line_id, s, p, o
FROM {_triples('textlink_dump')}"""

SUBJECT_GROUPS_SQL = f"""
SELECT s, count(*)::BIGINT AS n, list_sort(list(p || chr(31) || o)) AS statements
FROM {_triples('textlink_dump')} GROUP BY s"""

FIRST_LABEL_TRIPLES_SQL = f"""
SELECT line_id, s, p, o, o_kind, o_lang, o_datatype FROM {_triples('label_dump')} ORDER BY line_id LIMIT 1000"""

TEXTLINK_LEXICON_SQL = f"""
SELECT 'polysem' AS output, word, sense_no, raw_target, target, freq FROM ({TEXTLINK_POLYSEMY_SQL})
UNION ALL
SELECT 'syn', word, 1::BIGINT, target, target, freq FROM ({TEXTLINK_SYNONYMS_SQL})"""

LEXICON_SENSES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'labels_lex_entries' AS lexicon, headword AS word, 1::BIGINT AS sense_no, resource AS target,
         NULL::BIGINT AS freq FROM ({LABEL_LEXICON_SQL})
  UNION ALL SELECT 'redirects_syn', headword, 1, target, NULL FROM ({REDIRECT_SYNONYMS_SQL})
  UNION ALL SELECT 'disambig_polysem', word_headword, 1, target, NULL FROM ({DISAMBIG_POLYSEMY_SQL})
  UNION ALL SELECT 'textlinks_polysem', word, sense_no, target, freq FROM ({TEXTLINK_POLYSEMY_SQL})
            WHERE target IS NOT NULL
  UNION ALL SELECT 'textlinks_syn', word, 1, target, freq FROM ({TEXTLINK_SYNONYMS_SQL}))"""

# --- rendering and ingest ------------------------------------------------------------------


def _node_term(x: str) -> str:
    return f"CASE WHEN starts_with({x}, '_:') THEN {x} ELSE '<' || {x} || '>' END"


def _line(s: str = "s", p: str = "p", o: str = "o", kind: str = "o_kind", lang: str = "o_lang",
          dt: str = "o_datatype") -> str:
    """An N-Triples line: single spaces; literals escaped backslash first, then quote,
    newline, carriage return and tab."""
    esc = f"replace({o}, '\\', '\\\\')"
    for raw, out in (("'\"'", "'\\\"'"), ("chr(10)", "'\\n'"), ("chr(13)", "'\\r'"), ("chr(9)", "'\\t'")):
        esc = f"replace({esc}, {raw}, {out})"
    obj = (f"CASE {kind} WHEN 'iri' THEN '<' || {o} || '>' WHEN 'bnode' THEN {o} "
           f"ELSE '\"' || {esc} || '\"' || CASE WHEN {lang} IS NOT NULL THEN '@' || {lang} "
           f"WHEN {dt} IS NOT NULL THEN '^^<' || {dt} || '>' ELSE '' END END")
    return f"({_node_term(s)} || ' ' || {_node_term(p)} || ' ' || {obj} || ' .')"


EXPORTED_LABEL_LINES_SQL = f"SELECT line_id, {_line()} AS line FROM {_triples('label_dump')}"

WRITTEN_LABEL_LINES_SQL = f"SELECT {_line()} AS line FROM {_triples('label_dump')}"

MERGED_STATEMENT_LINES_SQL = " UNION ".join(
    f"SELECT trimmed AS line FROM ({_parsed(t)}) WHERE valid"
    for t in ("label_dump", "redirect_dump", "disambig_dump"))

FLAT_DISAMBIGUATION_GRAPHS_SQL = f"""
SELECT group_key, line, count(*) OVER (PARTITION BY group_key)::BIGINT AS n
FROM (SELECT DISTINCT group_key, {_line()} AS line FROM ({EMIT_DISAMBIGUATIONS_SQL}))"""

SYNSET_DOCUMENTS_SQL = f"""
SELECT group_key, count(*)::BIGINT AS n_triples, string_agg(line, chr(10) ORDER BY line) AS document
FROM (SELECT DISTINCT group_key, {_line()} AS line FROM ({EMIT_SYNSETS_SQL}))
GROUP BY group_key"""

INGEST_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dump, src_file, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE valid)::BIGINT AS statements,
       count(DISTINCT (s, p, o, o_kind, o_lang, o_datatype)) FILTER (WHERE valid)::BIGINT AS distinct_statements,
       count(*) FILTER (WHERE NOT valid AND trimmed = '')::BIGINT AS blank,
       count(*) FILTER (WHERE NOT valid AND starts_with(trimmed, '#'))::BIGINT AS comment,
       count(*) FILTER (WHERE NOT valid AND trimmed <> '' AND NOT starts_with(trimmed, '#'))::BIGINT AS malformed
FROM ({_parsed(t)}) GROUP BY src_file"""
    for t in ("label_dump", "redirect_dump", "disambig_dump", "textlink_dump"))

CROSS_LEXICON_AGREEMENT_SQL = f"""
SELECT headword, resource,
       bool_or(source = 'label') AS labels, bool_or(source = 'redirect') AS redirects,
       bool_or(source = 'disambiguation') AS disambiguations, bool_or(source = 'anchor') AS anchors,
       count(DISTINCT source)::BIGINT AS sources
FROM (SELECT * FROM ({HEADWORD_INDEX_SQL})
      UNION SELECT word, target, 'anchor' FROM ({TEXTLINK_POLYSEMY_SQL}) WHERE target IS NOT NULL)
GROUP BY headword, resource"""

CLOSURE_RESOLVED_POLYSEMY_SQL = f"""
SELECT word, target, count(*)::BIGINT AS n_senses, sum(freq)::BIGINT AS freq,
       list_sort(list_distinct(list(raw_target))) AS raw_targets
FROM (SELECT DISTINCT s.word, coalesce(c.final_target, s.raw_target) AS target, s.sense_no, s.raw_target, s.freq
      FROM {_POLYSEM_NUMBERED} s
      LEFT JOIN (SELECT source, final_target FROM ({REDIRECT_CLOSURE_SQL}) WHERE final_target IS NOT NULL) c
        ON s.raw_target = c.source
      WHERE s.raw_target IS NOT NULL)
GROUP BY word, target"""

LABEL_LANGUAGES_SQL = f"""
SELECT s AS resource, count(*)::BIGINT AS labels,
       list_sort(coalesce(list(DISTINCT o_lang) FILTER (WHERE o_lang IS NOT NULL), [])) AS tags,
       bool_or(o_lang IS NULL OR lower(o_lang) = '{_CFG.lang}' OR starts_with(lower(o_lang), '{_CFG.lang}-'))
         AS in_run_language
FROM {_triples('label_dump')} WHERE o_kind = 'literal' GROUP BY s"""

# --- the whole lexicon as files -------------------------------------------------------------

_REDIRECT_SYNSETS = f"""
{_emit(REDIRECT_SYNONYMS_SQL, _entry("headword", "headword") + [_iri(_le("headword"), _SENSE, _ls("word"))]
       + _sense(_ls("word"), "target") + [_text(_ls("word"), _TOPIC, "qualifier")])}
UNION
SELECT {_ls('word')}, '{_SYNONYM}', {_ls('v')}, 'iri', NULL, NULL
FROM (SELECT word, unnest(synonyms) AS v FROM ({REDIRECT_SYNONYMS_SQL}))"""

_LEXICON_FILES = {
    "labels_lex_entries.nt": EMIT_LABEL_GRAPHS_SQL, "disambig_polysem.nt": EMIT_DISAMBIGUATIONS_SQL,
    "textlinks_polysem.nt": EMIT_POLYSEMY_SQL, "textlinks_syn.nt": EMIT_SYNSETS_SQL, "redirects_syn.nt": _REDIRECT_SYNSETS,
}
_ALL_TRIPLES = " UNION ".join(f"SELECT s, p, o, o_kind, o_lang, o_datatype FROM ({sql})" for sql in _LEXICON_FILES.values())

LEXICON_FILES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS file, {_line()} AS line FROM ({sql})" for name, sql in {**_LEXICON_FILES, "all_merged.nt": _ALL_TRIPLES}.items())

LEXICON_AUDIT_SQL = f"""
WITH t AS MATERIALIZED ({_ALL_TRIPLES}),
senses AS (SELECT DISTINCT s FROM t WHERE p = '{_TYPE}' AND o = '{_SENSE_CLASS}'),
entries AS (SELECT DISTINCT s FROM t WHERE p = '{_TYPE}' AND o = '{_ENTRY}'),
forms AS (SELECT DISTINCT o AS s FROM t WHERE p = '{_FORM}'),
counts AS (
  SELECT 'sense_reference' AS rule, s AS subject, (SELECT count(*) FROM t WHERE t.s = x.s AND p = '{_REF}') AS found FROM senses x
  UNION ALL SELECT 'sense_entry', s, (SELECT count(*) FROM t WHERE t.o = x.s AND p = '{_SENSE}' AND t.s IN (FROM entries)) FROM senses x
  UNION ALL SELECT 'entry_sense', s, (SELECT count(*) FROM t WHERE t.s = x.s AND p = '{_SENSE}') FROM entries x
  UNION ALL SELECT 'entry_form', s, (SELECT count(*) FROM t WHERE t.s = x.s AND p = '{_FORM}') FROM entries x
  UNION ALL SELECT 'form_text', s, (SELECT count(*) FROM t WHERE t.s = x.s AND p = '{_REP}') FROM forms x)
SELECT rule, subject, found FROM counts WHERE CASE rule WHEN 'entry_sense' THEN found = 0 ELSE found <> 1 END
UNION ALL SELECT 'self_synonym', s, 1 FROM t WHERE p = '{_SYNONYM}' AND s = o AND s IN (FROM senses)
UNION ALL SELECT 'one_way_synonym', s, count(*) FROM t WHERE p = '{_SYNONYM}' AND s IN (FROM senses)
  AND (s, o) NOT IN (SELECT (o, s) FROM t WHERE p = '{_SYNONYM}') GROUP BY s"""
