"""Jobs compared, as multisets of rows, with DuckDB statements of their results.

The statements re-derive each result from the raw dump tables with their own
N-Triples grammar, so every comparison checks the Spark loader too.
"""

from __future__ import annotations

from collections import Counter

import pytest

from lexigraph.operators.graph import TRIPLE
from lexigraph.plans import expected_sql as S
from lexigraph.plans import jobs as J
from tests.compare import diff, duck_rows, spark_rows

CASES = {
    "load_triples": (J.load_label_triples, S.LABEL_TRIPLES_SQL),
    "project_labels": (J.project_label_pairs, S.LABEL_PAIRS_SQL),
    "project_edges": (J.project_redirect_edges, S.REDIRECT_EDGES_SQL),
    "clean_lines": (J.clean_label_lines, S.CLEAN_LABEL_LINES_SQL),
    "prefilter_lines": (J.prefilter_textlink_lines, S.PREFILTERED_TEXTLINK_LINES_SQL),
    "quarantine_lines": (J.quarantine_all, S.QUARANTINE_SQL),
    "pair_mentions": (J.mention_pairs, S.MENTION_PAIRS_SQL),
    "count_anchor_targets": (J.anchor_target_counts, S.ANCHOR_TARGET_COUNTS_SQL),
    "count_target_anchors": (J.target_anchor_counts, S.TARGET_ANCHOR_COUNTS_SQL),
    "number_senses": (J.numbered_anchor_senses, S.NUMBERED_SENSES_SQL),
    "filter_unreliable": (J.reliable_anchor_targets, S.RELIABLE_TARGETS_SQL),
    "textlinks_polysem": (J.textlinks_polysem, S.TEXTLINK_POLYSEMY_SQL),
    "anchor_sense_counts": (J.anchor_sense_counts, S.ANCHOR_SENSE_COUNTS_SQL),
    "resolve_redirects": (J.resolved_link_targets, S.RESOLVED_LINK_TARGETS_SQL),
    "join_redirect_source_labels": (J.redirect_source_labels, S.REDIRECT_SOURCE_LABELS_SQL),
    "join_redirect_target_labels": (J.redirect_both_labels, S.REDIRECT_BOTH_LABELS_SQL),
    "join_disambig_page_labels": (J.disambig_page_labels, S.DISAMBIG_PAGE_LABELS_SQL),
    "join_disambig_target_labels": (J.disambig_target_labels, S.DISAMBIG_TARGET_LABELS_SQL),
    "redirect_chains": (J.redirect_chains, S.REDIRECT_CHAINS_SQL),
    "label_conflicts": (J.label_conflicts, S.LABEL_CONFLICTS_SQL),
    "top_senses_per_word": (J.top_senses_per_word, S.TOP_SENSES_SQL),
    "unreliable_share": (J.unreliable_share, S.UNRELIABLE_SHARE_SQL),
    "labels_lex_entries": (J.labels_lex_entries, S.LABEL_LEXICON_SQL),
    "normalize_headwords": (J.label_headwords, S.HEADWORDS_SQL),
    "extract_qualifiers": (J.label_qualifiers, S.QUALIFIERS_SQL),
    "redirects_syn": (J.redirects_syn, S.REDIRECT_SYNONYMS_SQL),
    "group_redirects": (J.redirect_groups, S.GROUP_REDIRECTS_SQL),
    "textlinks_syn": (J.textlinks_syn, S.TEXTLINK_SYNONYMS_SQL),
    "synonym_pairs": (J.anchor_synonym_pairs, S.SYNONYM_PAIRS_SQL),
    "disambig_polysem": (J.disambig_polysem, S.DISAMBIG_POLYSEMY_SQL),
    "backfill_labels": (J.candidate_labels, S.CANDIDATE_LABELS_SQL),
    "anchor_commonness": (J.anchor_commonness, S.ANCHOR_COMMONNESS_SQL),
    "anchor_ambiguity": (J.anchor_ambiguity, S.ANCHOR_AMBIGUITY_SQL),
    "resolved_target_totals": (J.resolved_target_totals, S.RESOLVED_TARGET_TOTALS_SQL),
    "polysemy_histogram": (J.polysemy_histogram, S.POLYSEMY_HISTOGRAM_SQL),
    "headword_index": (J.headword_index, S.HEADWORD_INDEX_SQL),
    "dangling_link_targets": (J.dangling_link_targets, S.DANGLING_LINK_TARGETS_SQL),
    "dump_profile": (J.dump_profile, S.DUMP_PROFILE_SQL),
    "group_disambiguations": (J.disambiguation_groups, S.DISAMBIG_GROUPS_SQL),
    "lexicon_stats": (J.lexicon_stats, S.LEXICON_STATS_SQL),
    "redirect_closure": (J.redirect_closure, S.REDIRECT_CLOSURE_SQL),
    "synonym_components": (J.synonym_components, S.SYNONYM_COMPONENTS_SQL),
    "mint_identifiers": (J.headword_identifiers, S.MINT_IDENTIFIERS_SQL),
    "emit_entries": (J.label_entry_triples, S.EMIT_ENTRIES_SQL),
    "emit_senses": (J.label_sense_triples, S.EMIT_SENSES_SQL),
    "emit_label_graphs": (J.label_graph_triples, S.EMIT_LABEL_GRAPHS_SQL),
    "emit_frequencies": (J.polysemy_frequency_triples, S.EMIT_FREQUENCIES_SQL),
    "emit_polysemy": (J.polysemy_triples, S.EMIT_POLYSEMY_SQL),
    "emit_synsets": (J.synset_triples, S.EMIT_SYNSETS_SQL),
    "emit_disambiguations": (J.disambiguation_graph_triples, S.EMIT_DISAMBIGUATIONS_SQL),
    "pair_mention_anchors": (J.mention_anchor_pairs, S.MENTION_ANCHORS_SQL),
    "filter_group_size": (J.redirect_groups_of_size, S.REDIRECT_GROUPS_OF_THREE_SQL),
    "union_triples": (J.union_label_redirect_triples, S.LABEL_REDIRECT_UNION_SQL),
    "split_by_predicate": (J.split_link_statements, S.LINK_SPLIT_SQL),
    "group_by_subject": (J.group_textlink_subjects, S.SUBJECT_GROUPS_SQL),
    "limit_rows": (J.limit_label_triples, S.FIRST_LABEL_TRIPLES_SQL),
    "textlinks_lexicon": (J.textlinks_lexicon, S.TEXTLINK_LEXICON_SQL),
    "lexicon_senses": (J.lexicon_senses, S.LEXICON_SENSES_SQL),
    "dedup_within_group": (J.disambiguation_triple_sets, S.EMIT_DISAMBIGUATIONS_SQL),
    "export_ntriples": (J.export_label_lines, S.EXPORTED_LABEL_LINES_SQL),
    "write_dataset": (J.write_label_lines, S.WRITTEN_LABEL_LINES_SQL),
    "merge_distinct": (J.merge_statement_lines, S.MERGED_STATEMENT_LINES_SQL),
    "flatten_graphs": (J.flatten_disambiguation_graphs, S.FLAT_DISAMBIGUATION_GRAPHS_SQL),
    "group_ntriples_docs": (J.synset_ntriples_documents, S.SYNSET_DOCUMENTS_SQL),
    "ingest_dumps": (J.ingest_dumps, S.INGEST_REPORT_SQL),
    "cross_lexicon_agreement": (J.cross_lexicon_agreement, S.CROSS_LEXICON_AGREEMENT_SQL),
    "resolved_textlinks_polysem": (J.resolved_textlinks_polysem, S.CLOSURE_RESOLVED_POLYSEMY_SQL),
    "audit_lexicon": (J.audit_lexicon, S.LEXICON_AUDIT_SQL),
    "label_language_report": (J.label_language_report, S.LABEL_LANGUAGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    got, want = spark_rows(df), duck_rows(sql, sf001, df.columns)
    assert got == want, diff(got, want)


def test_sampled_groups_are_whole(spark, sf001):
    want = Counter({r: n for r, n in duck_rows(S.EMIT_POLYSEMY_SQL, sf001, ["group_key", *TRIPLE]).items()})
    first = sorted({r[0] for r in want})[:10]
    assert spark_rows(J.sample_polysemy_groups(spark, sf001).select("group_key", *TRIPLE)) == Counter({r: n for r, n in want.items() if r[0] in first})


@pytest.mark.parametrize("name", ["load_triples", "textlinks_polysem", "quarantine_lines"])
def test_job_matches_statement_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    df = job(spark, odd_dir)
    got, want = spark_rows(df), duck_rows(sql, odd_dir, df.columns)
    assert got == want, diff(got, want)
