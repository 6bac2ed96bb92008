SELECT * FROM post_lines WHERE string_split(line_text, ',')[2] = 'link'
