"""textclf: distributed text classification and classifier comparison on Spark.

The library reads labelled documents (landed files or an article export), cleans and
tokenises them, builds hashed TF-IDF features, selects features by chi-square, trains
Naive Bayes, decision-tree and random-forest units with seeded k-fold grid search, and
reports per-class metrics, macro and weighted F1, one-way ANOVA and Tukey-Kramer tests.
Every step is a DataFrame job; nothing passes whole through the driver.
"""

__all__ = ["session"]
