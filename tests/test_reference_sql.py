"""Each job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows
from tessera.plans import (applications, libsvm_points, message_filter, messages, people, ratings, retail,
                           shareholdings, specimens, streams, trips)

CASES = {
    "channel_counts": (applications.channel_counts, applications.CHANNEL_COUNTS_SQL),
    "parsed_applications": (applications.parse_applications, applications.PARSED_APPLICATIONS_SQL),
    "top_channels": (applications.top_channels, applications.TOP_CHANNELS_SQL),
    "people": (people.people, people.PARSED_PEOPLE_SQL),
    "occupations": (people.occupations, people.PARSED_OCCUPATIONS_SQL),
    "people_summary": (people.people_summary, people.PEOPLE_SUMMARY_SQL),
    "people_day_gap": (people.people_day_gap, people.PEOPLE_DAY_GAP_SQL),
    "people_by_age": (people.people_by_age, people.PEOPLE_BY_AGE_SQL),
    "male_occupations": (people.male_occupations, people.MALE_OCCUPATIONS_SQL),
    "people_without_headers": (people.people_without_headers, people.PEOPLE_WITHOUT_HEADERS_SQL),
    "zip_lines": (people.zip_people_occupation_lines, people.ZIP_PEOPLE_OCCUPATION_LINES_SQL),
    "zip_padded": (people.zip_padded_slices, people.ZIP_PADDED_SLICES_SQL),
    "typed_invoice_lines": (retail.typed_invoice_lines, retail.PARSED_INVOICE_LINES_SQL),
    "line_amounts": (retail.line_amounts, retail.LINE_AMOUNTS_SQL),
    "country_sales": (retail.country_sales_summary, retail.COUNTRY_SALES_SUMMARY_SQL),
    "code_descriptions": (retail.stock_code_descriptions, retail.STOCK_CODE_DESCRIPTIONS_SQL),
    "code_cogroup": (retail.stock_code_cogroup, retail.STOCK_CODE_COGROUP_SQL),
    "first_line": (retail.lookup_invoice_first_line, retail.LOOKUP_INVOICE_FIRST_LINE_SQL),
    "union_all": (retail.stock_codes_union_all, retail.STOCK_CODES_UNION_ALL_SQL),
    "union_distinct": (retail.stock_codes_union_distinct, retail.STOCK_CODES_UNION_DISTINCT_SQL),
    "both_months": (retail.stock_codes_in_both_months, retail.STOCK_CODES_IN_BOTH_MONTHS_SQL),
    "without_cancelled": (retail.lines_without_cancelled_codes, retail.LINES_WITHOUT_CANCELLED_CODES_SQL),
    "country_index": (retail.country_index_skip_unseen, retail.COUNTRY_INDEX_SKIP_UNSEEN_SQL),
    "baskets": (retail.invoice_baskets, retail.INVOICE_BASKETS_SQL),
    "itemsets": (retail.invoice_frequent_itemsets, retail.INVOICE_FREQUENT_ITEMSETS_SQL),
    "rules": (retail.invoice_association_rules, retail.INVOICE_ASSOCIATION_RULES_SQL),
    "rule_report": (retail.retail_rule_report, retail.RETAIL_RULE_REPORT_SQL),
    "rule_suggestions": (retail.invoice_rule_suggestions, retail.INVOICE_RULE_SUGGESTIONS_SQL),
    "customer_measures": (lambda spark, data_dir: retail.customer_measures(retail.typed_invoice_lines(spark, data_dir)),
                          retail.CUSTOMER_MEASURES_SQL),
    "fund_changes": (shareholdings.shareholding_fund_changes, shareholdings.SHAREHOLDING_FUND_CHANGES_SQL),
    "nearest_centre": (trips.trip_nearest_centre, trips.TRIP_NEAREST_CENTRE_SQL),
    "calendar_counts": (trips.trip_calendar_counts, trips.TRIP_CALENDAR_COUNTS_SQL),
    "busiest_hour_centre": (trips.trip_busiest_hour_centre, trips.TRIP_BUSIEST_HOUR_CENTRE_SQL),
    "centre_sizes": (trips.trip_centre_sizes, trips.TRIP_CENTRE_SIZES_SQL),
    "hour_counts": (trips.trip_hour_counts, trips.TRIP_HOUR_COUNTS_SQL),
    "base_hour_grid": (trips.base_hour_grid, trips.BASE_HOUR_GRID_SQL),
    "row_positions": (trips.trip_row_positions, trips.TRIP_ROW_POSITIONS_SQL),
    "distinct_trips": (trips.distinct_trips, trips.DISTINCT_TRIPS_SQL),
    "feature_vectors": (trips.trip_feature_vectors, trips.TRIP_FEATURE_VECTORS_SQL),
    "json_export": (trips.trips_json_export, trips.TRIPS_JSON_EXPORT_SQL),
    "base_one_hot": (trips.base_one_hot, trips.BASE_ONE_HOT_SQL),
    "filter_accuracy": (message_filter.filter_accuracy, message_filter.FILTER_ACCURACY_SQL),
    "filter_weighted_f1": (message_filter.filter_weighted_f1, message_filter.FILTER_WEIGHTED_F1_SQL),
    "filter_roc_auc": (message_filter.filter_roc_auc, message_filter.FILTER_ROC_AUC_SQL),
    "filter_best_threshold": (message_filter.filter_best_threshold, message_filter.FILTER_BEST_THRESHOLD_SQL),
    "word_count": (messages.batch_word_count, messages.BATCH_WORD_COUNT_SQL),
    "message_lines": (messages.message_lines, messages.MESSAGE_LINES_SQL),
    "message_tokens": (messages.message_tokens, messages.MESSAGE_TOKENS_SQL),
    "vocabulary_counts": (messages.message_vocabulary_counts, messages.MESSAGE_VOCABULARY_COUNTS_SQL),
    "fixed_vocab_counts": (messages.message_fixed_vocab_counts, messages.MESSAGE_FIXED_VOCAB_COUNTS_SQL),
    "char_bigrams": (messages.message_char_bigrams, messages.MESSAGE_CHAR_BIGRAMS_SQL),
    "id_slices": (messages.message_id_slices, messages.MESSAGE_ID_SLICES_SQL),
    "label_index": (specimens.species_label_index, specimens.SPECIES_LABEL_INDEX_SQL),
    "category_slots": (specimens.specimen_category_slots, specimens.SPECIMEN_CATEGORY_SLOTS_SQL),
    "valid_ratings": (ratings.valid_ratings, ratings.VALID_RATINGS_SQL),
    "item_mean_rmse": (ratings.item_mean_rmse, ratings.ITEM_MEAN_RMSE_SQL),
    "libsvm_points": (libsvm_points.points, libsvm_points.PARSED_POINTS_SQL),
    "typed_shareholdings": (shareholdings.parse_shareholdings, shareholdings.PARSED_SHAREHOLDINGS_SQL),
    "numeric_fields": (shareholdings.shareholding_numeric_fields, shareholdings.SHAREHOLDING_NUMERIC_FIELDS_SQL),
    "latest_records": (shareholdings.shareholding_latest, shareholdings.SHAREHOLDING_LATEST_SQL),
    "stream_word_totals": (streams.stream_word_totals, streams.STREAM_WORD_TOTALS_SQL),
    "stream_top_words": (streams.stream_top_words_preview, streams.STREAM_TOP_WORDS_PREVIEW_SQL),
    "stream_decoded": (streams.stream_decoded_values, streams.STREAM_DECODED_VALUES_SQL),
    "stream_words": (streams.stream_words, streams.STREAM_WORDS_SQL),
    "stream_key_counts": (streams.stream_key_counts, streams.STREAM_KEY_COUNTS_SQL),
    "stream_key_activity": (streams.stream_key_activity, streams.STREAM_KEY_ACTIVITY_SQL),
    "application_rejects": (applications.application_line_rejects, applications.APPLICATION_LINE_REJECTS_SQL),
    "people_rejects": (people.people_line_rejects, people.PEOPLE_LINE_REJECTS_SQL),
    "occupation_rejects": (people.occupation_line_rejects, people.OCCUPATION_LINE_REJECTS_SQL),
    "invoice_rejects": (retail.invoice_line_rejects, retail.INVOICE_LINE_REJECTS_SQL),
    "rating_rejects": (ratings.rating_rejects, ratings.RATING_REJECTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd table set")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
