"""Registry of all jobs exposed by the CLI."""

from tallyloom.jobs import (
    books,
    chat,
    exports,
    groceries,
    pairs,
    people,
    post_models,
    posts,
    reviews,
    routes,
    sales,
)

JOBS = (
    posts.report_posts,
    posts.export_posts,
    exports.profile_lines,
    exports.ingest_posts,
    exports.count_posts_per_date,
    exports.upsert_posts,
    exports.keep_export_ledger,
    pairs.summarize_pairs,
    pairs.sort_ratings,
    chat.count_words,
    chat.count_words_by_arrival,
    chat.count_words_by_clock,
    chat.count_words_by_send_time,
    chat.track_trending_words,
    people.analyze_people,
    people.cut_out_person,
    people.connect_people,
    routes.export_lanes,
    routes.track_lanes,
    groceries.suggest_products,
    groceries.suggest_at_checkout,
    books.train_book_model,
    books.recommend_books,
    post_models.cluster_posts,
    post_models.classify_post_types,
    post_models.regress_loves_by_line,
    post_models.regress_loves_by_tree,
    post_models.regress_by_elastic_net,
    post_models.regress_by_tree,
    reviews.classify_reviews,
    reviews.score_arriving_reviews,
    sales.build_sales_calendar,
    sales.forecast_sales,
)
