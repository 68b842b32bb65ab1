{{collected}},
{{indicators}}
