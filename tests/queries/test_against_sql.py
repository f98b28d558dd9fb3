import pytest

from tallyspan.plans import (
    classes,
    diameters,
    distances,
    jobs,
    loading,
    partitions,
    samples,
    streams,
    words,
)

REFERENCE_SQL = {
    jobs.word_count_job: jobs.CORPUS_SUMMARY_SQL,
    jobs.counting_methods_job: jobs.COUNTING_METHODS_SQL,
    loading.read_documents: loading.DOCUMENT_LINES_SQL,
    loading.read_labeled: loading.LABELED_RECORDS_SQL,
    loading.load_labeled_records: loading.RECORD_STATUS_SQL,
    loading.load_points: loading.POINT_STATUS_SQL,
    loading.read_points: loading.LINE_POINTS_SQL,
    words.tokens: words.TOKENS_SQL,
    words.term_counts: words.TERM_COUNTS_SQL,
    words.word_count: words.WORD_COUNT_SQL,
    words.word_count_by_partition: words.WORD_COUNT_SQL,
    words.word_count_by_source: words.WORD_COUNT_BY_SOURCE_SQL,
    words.word_count_merge: words.WORD_COUNT_MERGE_SQL,
    words.word_length: words.WORD_LENGTHS_SQL,
    words.distinct_words: words.DISTINCT_WORDS_SQL,
    words.average_word_length: words.AVERAGE_WORD_LENGTH_SQL,
    words.word_length_histogram: words.WORD_LENGTH_HISTOGRAM_SQL,
    words.top_words: words.TOP_WORDS_SQL,
    words.top_words_per_class: words.TOP_WORDS_PER_CLASS_SQL,
    words.vocabulary_by_language: words.VOCABULARY_BY_LANGUAGE_SQL,
    words.vocabulary_growth: words.VOCABULARY_GROWTH_SQL,
    classes.class_count_by_partition: classes.CLASS_COUNT_SQL,
    classes.class_count_by_bucket: classes.CLASS_COUNT_BY_BUCKET_SQL,
    classes.class_count_sorted: classes.CLASS_COUNT_SORTED_SQL,
    classes.max_class_frequency: classes.MAX_CLASS_FREQUENCY_SQL,
    classes.top_class: classes.TOP_CLASS_SQL,
    classes.most_frequent_classes: classes.MOST_FREQUENT_CLASSES_SQL,
    classes.repeated_record_ids: classes.REPEATED_RECORD_IDS_SQL,
    classes.class_count_upsert: classes.CURRENT_CLASSES_SQL,
    partitions.record_count: partitions.DOCUMENT_COUNT_SQL,
    partitions.bucket_by_id: partitions.ID_BUCKETS_SQL,
    partitions.bucket_skew_profile: partitions.BUCKET_SKEW_PROFILE_SQL,
    samples.sample_exact: samples.SAMPLE_SQL,
    samples.sample_per_class: samples.SAMPLE_PER_CLASS_SQL,
    samples.without_sample: samples.WITHOUT_SAMPLE_SQL,
    distances.cross_distances: distances.CROSS_DISTANCES_SQL,
    distances.nearest_center: distances.NEAREST_CENTER_SQL,
    distances.farthest_points: distances.FARTHEST_POINTS_SQL,
    distances.pairwise_distances: distances.PAIRWISE_DISTANCES_SQL,
    distances.set_spread: distances.SET_SPREAD_SQL,
    distances.mean_pairwise_distance: distances.MEAN_PAIRWISE_DISTANCE_SQL,
    diameters.diameter_exact: diameters.DIAMETER_SQL,
    streams.stream_word_count: streams.WORD_AND_DOCUMENT_COUNT_SQL,
    streams.stream_class_count: streams.MARKED_CLASS_COUNT_SQL,
    streams.stream_hourly_top_class: streams.HOURLY_TOP_CLASS_SQL,
    streams.stream_point_intake: streams.MESSAGE_STATUS_SQL,
    streams.stream_center_coverage: streams.CENTER_COVERAGE_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(tables, query):
    tables.check(query, REFERENCE_SQL[query])
