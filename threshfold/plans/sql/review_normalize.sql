{{normalized_reviews}}
