"""OntoLex-Lemon triples of lexicon rows.

Each emitter turns relational lexicon rows into triple rows with one
``inline(array(struct, ...))`` generator and then makes each group's triples a set.
For this the rows are written once below the shared folder and counted.  Optional
triples are generated with a NULL object and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as V
from ..config import UNIT_SEP, LexConfig
from ..functions.text import entry_iri, form_iri, sense_iri
from ..session import scratch_path
from ..sources.sinks import materialize
from .graph import TRIPLE
from .relations import deal, linked_senses


def _null() -> Column:
    return F.lit(None).cast("string")


def triple(s: Column, p: str | Column, o: Column, kind: str, lang: Column | None = None,
           datatype: str | None = None) -> Column:
    """One triple as a struct of the six triple columns."""
    return F.struct(
        s.alias("s"),
        (F.lit(p) if isinstance(p, str) else p).alias("p"),
        o.alias("o"),
        F.lit(kind).alias("o_kind"),
        (lang if lang is not None else _null()).alias("o_lang"),
        (F.lit(datatype) if datatype else _null()).alias("o_datatype"),
    )


def iri(s: Column, p: str, o: Column | str) -> Column:
    return triple(s, p, F.lit(o) if isinstance(o, str) else o, "iri")


def text(s: Column, p: str, o: Column, cfg: LexConfig) -> Column:
    return triple(s, p, o, "literal", F.lit(cfg.lang))


def generate(rows: DataFrame, group_key: Column | None, triples: list[Column]) -> DataFrame:
    """Expand each row into the given triples; drop those with a NULL object."""
    cols = [group_key.alias("group_key")] if group_key is not None else []
    out = rows.select(*cols, F.inline(F.array(*triples)))
    return out.where(F.col("o").isNotNull())


def set_of(rows: DataFrame, group_key: Column | None, triples: list[Column]) -> DataFrame:
    """The given triples of all rows, one row per distinct triple (within each group, if there is a group key).

    Rows make many triples each, so ``rows``, a written table, is counted and dealt to as many tasks as its triples ask for.
    """
    n = rows.count() * len(triples)
    keys = ["group_key"] if group_key is not None else []
    made = generate(deal(rows, n, *rows.columns), group_key, triples)
    return deal(made, n, *keys, "s").dropDuplicates(keys + TRIPLE)


def _written(rows: DataFrame) -> DataFrame:
    return materialize(rows, scratch_path(rows.sparkSession, "to-emit"))


# --- triple blocks ---------------------------------------------------------------------

def entry_block(word: Column, written: Column, cfg: LexConfig) -> list[Column]:
    """LE(w) a LexicalEntry; LE(w) canonicalForm CF(w); CF(w) writtenRep "written"."""
    ns = cfg.lex_ns
    le, cf = entry_iri(ns, word), form_iri(ns, word)
    return [
        iri(le, V.RDF_TYPE, V.LEXICAL_ENTRY),
        iri(le, V.CANONICAL_FORM, cf),
        text(cf, V.WRITTEN_REP, written, cfg),
    ]


def has_sense(word: Column, sense: Column, cfg: LexConfig) -> Column:
    return iri(entry_iri(cfg.lex_ns, word), V.SENSE, sense)


def sense_block(sense: Column, target: Column) -> list[Column]:
    """s a LexicalSense; s reference t."""
    return [iri(sense, V.RDF_TYPE, V.LEXICAL_SENSE), iri(sense, V.REFERENCE, target)]


def topic(sense: Column, qual: Column, cfg: LexConfig) -> Column:
    """s dct:subject "q" (dropped when q is NULL)."""
    return text(sense, V.SUBJECT, qual, cfg)


def frequency_node(lexicon: str, cfg: LexConfig, word: Column, key: Column) -> Column:
    """Blank node of a frequency record: a digest of lexicon, language, word and
    key, so the same record gets the same node in every run."""
    return F.concat(
        F.lit("_:f"),
        F.md5(F.concat_ws(UNIT_SEP, F.lit(lexicon), F.lit(cfg.lang), word, key)),
    )


def frequency_block(sense: Column, node: Column, freq: Column, cfg: LexConfig) -> list[Column]:
    """s frac:frequency b; b a CorpusFrequency; b frac:corpus CORPUS; b rdf:value f.
    Every triple is dropped when freq is NULL."""
    b = F.when(freq.isNotNull(), node)
    return [
        triple(sense, V.FREQUENCY, b, "bnode"),
        triple(b, V.RDF_TYPE, F.when(freq.isNotNull(), F.lit(V.CORPUS_FREQUENCY)), "iri"),
        triple(b, V.CORPUS_PROP, F.when(freq.isNotNull(), F.lit(cfg.corpus)), "iri"),
        triple(b, V.RDF_VALUE, freq.cast("string"), "literal", None, V.XSD_INT),
    ]


# --- emitters ----------------------------------------------------------------------------

def emit_entries(lex: DataFrame, cfg: LexConfig) -> DataFrame:
    """Entry triples of every (label, headword) row of the label lexicon."""
    h, w = F.col("headword"), F.col("label")
    t = entry_block(h, h, cfg) + [has_sense(h, sense_iri(cfg.lex_ns, w), cfg)]
    return set_of(_written(lex), None, t)


def emit_senses(lex: DataFrame, cfg: LexConfig) -> DataFrame:
    """Sense triples (type, reference, optional topic) of every label row."""
    s = sense_iri(cfg.lex_ns, F.col("label"))
    t = sense_block(s, F.col("resource")) + [topic(s, F.col("qualifier"), cfg)]
    return set_of(_written(lex), None, t)


def emit_label_graphs(lex: DataFrame, cfg: LexConfig) -> DataFrame:
    """Each label statement (keyed by its line_id) as a one-sense graph."""
    h, w = F.col("headword"), F.col("label")
    s = sense_iri(cfg.lex_ns, w)
    t = (entry_block(h, h, cfg) + [has_sense(h, s, cfg)]
         + sense_block(s, F.col("resource")) + [topic(s, F.col("qualifier"), cfg)])
    # The triples of one row are distinct by construction, so no shuffle is needed.
    return generate(lex, F.col("line_id"), t)


def emit_frequencies(polysem: DataFrame, cfg: LexConfig) -> DataFrame:
    """A frequency record per counted sense of the anchor polysemy lexicon."""
    rows = polysem.where(F.col("freq").isNotNull()).select(
        "word", "sense_no", "raw_target", "freq").distinct()
    w = F.col("word")
    s = sense_iri(cfg.lex_ns, w, F.col("sense_no"))
    node = frequency_node("textlinks_polysem", cfg, w, F.col("raw_target"))
    return set_of(_written(rows), None, frequency_block(s, node, F.col("freq"), cfg))


def emit_polysemy(polysem: DataFrame, cfg: LexConfig) -> DataFrame:
    """Entries with numbered senses, references and frequency records, grouped by word."""
    w = F.col("word")
    s = F.when(F.col("sense_no").isNotNull(), sense_iri(cfg.lex_ns, w, F.col("sense_no")))
    node = frequency_node("textlinks_polysem", cfg, w, F.col("raw_target"))
    t = (entry_block(w, w, cfg)
         + [triple(entry_iri(cfg.lex_ns, w), V.SENSE, s, "iri")]
         + [triple(s, V.RDF_TYPE, F.when(s.isNotNull(), F.lit(V.LEXICAL_SENSE)), "iri"),
            triple(s, V.REFERENCE, F.col("target"), "iri")]
         + frequency_block(s, node, F.col("freq"), cfg))
    return set_of(_written(polysem), w, t)


def _synonym_links(members: DataFrame, cfg: LexConfig) -> DataFrame:
    """The synonym links between the senses of each target's words, each once."""
    return linked_senses(members, sense_iri(cfg.lex_ns, F.col("word"))).select(
        "group_key", "s", F.lit(V.SYNONYM).alias("p"), "o", F.lit("iri").alias("o_kind"),
        _null().alias("o_lang"), _null().alias("o_datatype"))


def emit_synsets(members: DataFrame, cfg: LexConfig) -> DataFrame:
    """Mutually linked senses with frequency records, grouped by target, from (target, word, freq)."""
    w, t_ = F.col("word"), F.col("target")
    s = sense_iri(cfg.lex_ns, w)
    node = frequency_node("textlinks_syn", cfg, w, t_)
    t = (entry_block(w, w, cfg) + [has_sense(w, s, cfg)] + sense_block(s, t_)
         + frequency_block(s, node, F.col("freq"), cfg))
    members = _written(members)
    return set_of(members, t_, t).unionByName(_synonym_links(members, cfg))


def emit_redirect_synsets(members: DataFrame, cfg: LexConfig) -> DataFrame:
    """Redirect synonym sets: per (target, word) a one-sense entry with topic, and
    synonym links between first senses; grouped by target."""
    w, hw, t_ = F.col("word"), F.col("headword"), F.col("target")
    s = sense_iri(cfg.lex_ns, w)
    t = (entry_block(hw, hw, cfg) + [has_sense(hw, s, cfg)] + sense_block(s, t_)
         + [topic(s, F.col("qualifier"), cfg)])
    members = _written(members)
    return set_of(members, t_, t).unionByName(_synonym_links(members, cfg))


def emit_disambiguations(rows: DataFrame, cfg: LexConfig, dedup: bool = True,
                         own_written_rep: bool = False) -> DataFrame:
    """A head entry per page owning one sense per candidate, plus an entry per
    candidate headword.  The candidate's form is written with the page headword
    unless ``own_written_rep`` asks for the candidate's own headword."""
    h, g = F.col("page_headword"), F.col("word_headword")
    s = sense_iri(cfg.lex_ns, F.col("word"))
    t = (entry_block(h, h, cfg) + [has_sense(h, s, cfg)]
         + entry_block(g, g if own_written_rep else h, cfg) + [has_sense(g, s, cfg)]
         + sense_block(s, F.col("target")) + [topic(s, F.col("qualifier"), cfg)])
    return set_of(_written(rows), F.col("page"), t) if dedup else generate(rows, F.col("page"), t)
