{{count_matrix}}
