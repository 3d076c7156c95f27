SELECT range AS column_1 FROM range(10)
