-- Longest description wins (a null one ranks below ""); equal lengths go to the
-- greatest attribute values, compared in column order.
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY title
        ORDER BY COALESCE(length(description), -1) DESC, description DESC NULLS LAST,
                 price DESC NULLS LAST, contributor DESC NULLS LAST,
                 contributor_note DESC NULLS LAST, age_group DESC NULLS LAST,
                 book_review_link DESC NULLS LAST, amazon_product_url DESC NULLS LAST,
                 first_chapter_link DESC NULLS LAST) AS rn
    FROM entries
    WHERE title IS NOT NULL
)
SELECT ROW_NUMBER() OVER (ORDER BY title)::BIGINT AS id, title, description, price, contributor,
       contributor_note, age_group, book_review_link, amazon_product_url, first_chapter_link
FROM ranked
WHERE rn = 1
