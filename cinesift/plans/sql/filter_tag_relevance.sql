-- Genome rows with relevance strictly above one half.
SELECT movieId, tagId, relevance FROM tag_scores
WHERE movieId IS NOT NULL AND tagId IS NOT NULL AND relevance IS NOT NULL AND relevance > 0.5
