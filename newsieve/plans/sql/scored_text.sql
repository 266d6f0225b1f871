SELECT doc_id, length(bodies.paragraphs[:5])::INTEGER AS paragraphs, scored_text
FROM bodies
