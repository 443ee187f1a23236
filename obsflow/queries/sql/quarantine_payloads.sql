WITH {{landed}},
{{documents}}
SELECT path, reason FROM documents WHERE reason IS NOT NULL
