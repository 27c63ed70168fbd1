"""Run parameters of a lexicon build: dump vocabulary, output namespaces, language.

Every job takes a :class:`LexConfig`.  The defaults describe the sample knowledge
graph whose dumps the bundled jobs read; a build over another graph passes its own
predicate IRIs and namespaces.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Output vocabulary of the OntoLex-Lemon lexicon (W3C community standards).
ONTOLEX = "http://www.w3.org/ns/lemon/ontolex#"
LEXINFO = "http://www.lexinfo.net/ontology/2.0/lexinfo#"
DCT = "http://purl.org/dc/terms/"
# The frequency module namespace is written with `/nl/` (not `/ns/`) so that the
# records equal those of existing lexicon releases.
FRAC = "http://www.w3.org/nl/lemon/frac#"
RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
XSD = "http://www.w3.org/2001/XMLSchema#"

RDF_TYPE = RDF + "type"
RDF_VALUE = RDF + "value"
XSD_INT = XSD + "int"

LEXICAL_ENTRY = ONTOLEX + "LexicalEntry"
LEXICAL_SENSE = ONTOLEX + "LexicalSense"
CANONICAL_FORM = ONTOLEX + "canonicalForm"
WRITTEN_REP = ONTOLEX + "writtenRep"
SENSE = ONTOLEX + "sense"
REFERENCE = ONTOLEX + "reference"
SUBJECT = DCT + "subject"
SYNONYM = LEXINFO + "synonym"
FREQUENCY = FRAC + "frequency"
CORPUS_FREQUENCY = FRAC + "CorpusFrequency"
CORPUS_PROP = FRAC + "corpus"

# Separator used inside rendered (key, value) strings and md5 inputs.
UNIT_SEP = "\u001f"


@dataclass(frozen=True)
class LexConfig:
    """Parameters of one lexicon build over the dumps of one language."""

    lang: str = "xx"
    lex_base: str = "https://lex.example/"
    corpus: str = "https://corpus.example/text-links/"
    label_predicate: str = "http://vocab.example/schema#label"
    redirects_predicate: str = "http://vocab.example/ont/redirectsTo"
    disambiguates_predicate: str = "http://vocab.example/ont/disambiguates"
    anchor_predicate: str = "http://vocab.example/nif#anchorOf"
    link_predicate: str = "http://vocab.example/its#identRef"
    frequency_filter: bool = False

    @property
    def lex_ns(self) -> str:
        """Namespace of minted entries, forms and senses: base + language + '/'."""
        return f"{self.lex_base}{self.lang}/"

    def with_filter(self, on: bool) -> "LexConfig":
        return replace(self, frequency_filter=on)


DEFAULT_CONFIG = LexConfig()

# Turtle prefixes written at the top of every rendered document.
def turtle_prefixes(cfg: LexConfig) -> list[tuple[str, str]]:
    return [
        ("ontolex", ONTOLEX),
        ("lexinfo", LEXINFO),
        ("lex", cfg.lex_ns),
        ("dct", DCT),
        ("frac", FRAC),
    ]
