SELECT * FROM batch_store WHERE nodo = 'puerta00' AND fecha = '2025-10-20T22:00'
