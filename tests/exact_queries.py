"""Map each query that has an exact expected result to its reference SQL."""

from shelfwatch.plans import (
    books,
    books_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    sites,
    sites_sql,
)

EXACT_QUERIES = {
    deliveries.ingest_ratings: deliveries_sql.INGEST_RATINGS,
    deliveries.ingest_books: deliveries_sql.INGEST_BOOKS,
    deliveries.ingest_sites: deliveries_sql.INGEST_SITES,
    deliveries.load_text_folders: deliveries_sql.LOAD_TEXT_FOLDERS,
    deliveries.validate_input_files: deliveries_sql.VALIDATE_INPUT_FILES,
    deliveries.normalize_item_keys: deliveries_sql.NORMALIZE_ITEM_KEYS,
    deliveries.item_key_collisions: deliveries_sql.ITEM_KEY_COLLISIONS,
    deliveries.catalogue_gaps: deliveries_sql.CATALOGUE_GAPS,
    books.book_rating_report: books_sql.BOOK_RATING_REPORT,
    books.supported_books: books_sql.SUPPORTED_BOOKS,
    books.most_rated_books: books_sql.MOST_RATED_BOOKS,
    books.top_rated_books: books_sql.TOP_RATED_BOOKS,
    books.top_rated_books_by_text: books_sql.TOP_RATED_BOOKS_BY_TEXT,
    books.top_rated_weighted: books_sql.TOP_RATED_WEIGHTED,
    books.item_rating_stats: books_sql.ITEM_RATING_STATS,
    books.user_rating_stats: books_sql.USER_RATING_STATS,
    books.supported_book_spread: books_sql.SUPPORTED_BOOK_SPREAD,
    books.co_rated_books: books_sql.CO_RATED_BOOKS,
    books.ratings_dense_core: books_sql.RATINGS_DENSE_CORE,
    books.rating_graph_components: books_sql.RATING_GRAPH_COMPONENTS,
    books.rating_biases: books_sql.RATING_BIASES,
    evaluation.prediction_errors: evaluation_sql.PREDICTION_ERRORS,
    evaluation.prediction_rmse: evaluation_sql.PREDICTION_RMSE,
    evaluation.rmse_by_support: evaluation_sql.RMSE_BY_SUPPORT,
    evaluation.ranking_quality: evaluation_sql.RANKING_QUALITY,
    evaluation.verdict_accuracy: evaluation_sql.VERDICT_ACCURACY,
    evaluation.class_labels: evaluation_sql.CLASS_LABELS,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX,
    evaluation.class_report: evaluation_sql.CLASS_REPORT,
    evaluation.class_report_swapped: evaluation_sql.CLASS_REPORT_SWAPPED,
    evaluation.preview_verdicts: evaluation_sql.PREVIEW_VERDICTS,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVE,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.model_disagreement: evaluation_sql.MODEL_DISAGREEMENT,
    evaluation.errors_by_feature: evaluation_sql.ERRORS_BY_FEATURE,
    sites.index_labels: sites_sql.INDEX_LABELS,
    sites.feature_categories: sites_sql.FEATURE_CATEGORIES,
    sites.index_features: sites_sql.INDEX_FEATURES,
    sites.feature_gini_gain: sites_sql.FEATURE_GINI_GAIN,
    sites.feature_correlations: sites_sql.FEATURE_CORRELATIONS,
}
